"""DuckDB equivalents of the queries in `actigrade.llm.queries` that can be expressed in SQL."""

from actigrade.llm.queries import BLOCKED_WORDS, URL_RULES

EXACT_DEDUP = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

URL_VERDICTS = f"""
    WITH rules(verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
    urls AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    ),
    blocked AS (SELECT DISTINCT host FROM urls WHERE regexp_split_to_array(host, '[.-]') && {BLOCKED_WORDS}),
    fitting AS (
        SELECT page_id, rules.host || rules.path AS rule, verdict
        FROM urls JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
        QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
    ),
    on_blocked_host AS (SELECT page_id FROM urls JOIN blocked ON ends_with('.' || urls.host, '.' || blocked.host))
    SELECT page_id, host, path, rule,
           coalesce(verdict, IF(page_id IN (FROM on_blocked_host), 'block', 'allow')) AS verdict
    FROM urls LEFT JOIN fitting USING (page_id)"""
