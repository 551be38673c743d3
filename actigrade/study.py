"""Column names and constants shared by all jobs in the study."""

KEY = "id"
LABEL = "sii"

# The label is an ordinal class from 0 to 3; the default thresholds are the midpoints between classes.
CLASSES = (0, 1, 2, 3)
DEFAULT_THRESHOLDS = (0.5, 1.5, 2.5)

FOLDS = (1, 2, 3, 4, 5)
SEED = 42

# Sensor sample columns and their Spark types. `weekday` and the corrected clock `hour` are optional.
SAMPLE_TYPES = {
    "step": "bigint",
    "enmo": "double",
    "anglez": "double",
    "light": "double",
    "non_wear_flag": "double",
    "time_of_day": "bigint",
    "weekday": "int",
    "relative_date_pciat": "double",
    "hour": "double",
}

# Source names of the two columns that are named differently in the raw device files.
DEVICE_COLUMN_NAMES = {
    "non_wear_flag": "non-wear_flag",
    "relative_date_pciat": "relative_date_PCIAT",
}
