"""Small synthetic corpora for tests."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "wh", "ed", "ly", "st"],
    "bb": ["sch", "ü", "ein", "ung", "keit", "zu", "pf", "ä"],
    "cc": ["ка", "ни", "то", "ры", "жу", "ще", "ло", "мя"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  spaces   in  front and behind  ",
    "no\u00a0break\u2003em\x85next\x1cfile\0nul",
    "É é İ ß Σ ς e\u0301 \u0301x 澪標 \U0001f600\U0001f9ea",
    "line\nline\r\nline\n\n \nline",
    "#*$%&|<> 123 4.5 it's",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key place row salt draw stratum share size queue epoch score kept ids n_words fingerprint recipe first "
    "content start hits host rule target features windows language count"
).split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, words=60, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS `odd.name`",
    )
