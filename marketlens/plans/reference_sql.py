"""Reference SQL (DuckDB dialect) for the analyses whose result SQL can state.

Each constant is a standalone query over views named like the input tables
(``listing_lines``, ``lexicon``, ``hot_word_store`` ...).  The tests run them
in DuckDB and compare with the Spark results, as an independent second
implementation of the parsing rules: Java-style splitting, strict number
patterns, the province rule, price bands and dictionary segmentation.
"""

from __future__ import annotations

from marketlens.functions.bands import DEFAULT_EDGES, band_labels
from marketlens.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN

_TRIM = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
# Spark patterns end in \z; DuckDB's RE2 '$' already means end of text.
_DEC = DECIMAL_PATTERN.replace("\\z", "$")
_INT = INTEGER_PATTERN.replace("\\z", "$")


def _price(x: str) -> str:
    cast = f"TRY_CAST(trim({x}, {_TRIM}) AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({x}, '{_DEC}') AND isfinite({cast}) THEN {cast} END)"


def _count(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{_INT}') THEN TRY_CAST(trim({x}, {_TRIM}) AS BIGINT) END)"


def _province(x: str) -> str:
    return (f"(CASE WHEN contains({x}, '内蒙古') THEN split_part({x}, '区', 1) || '区' "
            f"ELSE split_part({x}, '省', 1) || '省' END)")


def _band_index(x: str) -> str:
    whens = " ".join(
        f"WHEN {x} >= {lo} AND {x} < {hi} THEN {i}"
        for i, (lo, hi) in enumerate(zip(DEFAULT_EDGES[:-1], DEFAULT_EDGES[1:]))
    )
    return f"(CASE {whens} END)"


def _band_label(x: str) -> str:
    labels = ", ".join(f"'{s}'" for s in band_labels())
    return f"([{labels}][{x} + 1])"


def _trailing_trimmed(x: str) -> str:
    return (f"list_slice({x}, 1, coalesce(list_max(list_transform({x}, "
            f"lambda p, i: CASE WHEN p = '' THEN 0 ELSE i END)), 0))")


_DAY = "CAST(regexp_extract(file_name, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)"

#: Shared CTEs: split lines, strict and lenient goods, three-level rows.
GOODS_CTES = f"""
split AS (
  SELECT file_name, line_no, value, loaded_at, string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM listing_lines
),
strict AS (
  SELECT file_name, line_no, loaded_at, f[1] AS category_path, f[2] AS title, f[3] AS address,
         {_price('f[4]')} AS price, {_count('f[5]')} AS comments, {_count('f[6]')} AS sales
  FROM split WHERE len(f) = 6
),
lenient AS (
  SELECT file_name, line_no, loaded_at, f[1] AS category_path, array_to_string(f[2:len(f) - 4], ',') AS title,
         f[len(f) - 3] AS address, {_price('f[len(f) - 2]')} AS price, {_count('f[len(f) - 1]')} AS comments,
         {_count('f[len(f)]')} AS sales
  FROM split WHERE len(f) >= 6
),
strict_parts AS (
  SELECT *, {_trailing_trimmed("string_split(category_path, '--')")} AS parts FROM strict
),
g3 AS (
  SELECT *, parts[1] AS l1, parts[2] AS l2, parts[3] AS l3,
         TRY_CAST(TRY_CAST(trunc(price) AS BIGINT)::HUGEINT * sales AS BIGINT) AS revenue, {_province('address')} AS province
  FROM strict_parts WHERE len(parts) = 3
),
lrev AS (
  SELECT *, TRY_CAST(TRY_CAST(trunc(price) AS BIGINT)::HUGEINT * sales AS BIGINT) AS revenue, {_province('address')} AS province FROM lenient
)"""


def _with(body: str, extra: str = "") -> str:
    recursive = "RECURSIVE " if "walk(" in extra else ""
    return f"WITH {recursive}{GOODS_CTES}{extra}\n{body}"


GOODS_STRICT_PARSE_SQL = _with(
    "SELECT file_name, line_no, category_path, title, address, price, comments, sales FROM strict"
)

GOODS_LENIENT_PARSE_SQL = _with(
    "SELECT file_name, line_no, category_path, title, address, price, comments, sales FROM lenient"
)

THREE_LEVEL_GOODS_SQL = _with(
    "SELECT file_name, line_no, l1, l2, l3, title, address, price, sales FROM g3"
)

REJECTED_GOODS_LENIENT_SQL = _with(f"""
SELECT file_name, line_no, value, reason FROM (
  SELECT file_name, line_no, value,
    CASE WHEN len(f) < 6 THEN 'field_count'
         WHEN {_price('f[len(f) - 2]')} IS NULL THEN 'bad_price'
         WHEN {_count('f[len(f)]')} IS NULL THEN 'bad_sales' END AS reason
  FROM split
) WHERE reason IS NOT NULL""")

_VALIDATED = f""",
checked AS (
  SELECT file_name, line_no, value,
    CASE WHEN len(f) = 6 THEN f[1] END AS category_path, CASE WHEN len(f) = 6 THEN f[2] END AS title,
    CASE WHEN len(f) = 6 THEN f[3] END AS address, CASE WHEN len(f) = 6 THEN {_price('f[4]')} END AS price,
    CASE WHEN len(f) = 6 THEN {_count('f[5]')} END AS comments,
    CASE WHEN len(f) = 6 THEN {_count('f[6]')} END AS sales,
    CASE WHEN len(f) <> 6 THEN 'field_count'
         WHEN len({_trailing_trimmed("string_split(f[1], '--')")}) <> 3 THEN 'category_depth'
         WHEN {_price('f[4]')} IS NULL THEN 'bad_price'
         WHEN {_count('f[6]')} IS NULL THEN 'bad_sales' END AS reason
  FROM split
)"""

LISTING_VALIDATION_JOB_SQL = _with(
    "SELECT file_name, line_no, category_path, title, address, price, comments, sales, reason FROM checked",
    _VALIDATED,
)

REJECTED_GOODS_STRICT_SQL = _with(
    "SELECT file_name, line_no, value, reason FROM checked WHERE reason IS NOT NULL", _VALIDATED
)

INCREMENTAL_LISTING_LOAD_JOB_SQL = _with(
    """SELECT DISTINCT file_name, line_no, category_path, title, address, price, comments, sales, reason
FROM checked WHERE reason IS NULL""",
    _VALIDATED,
)

FILE_REJECT_SUMMARY_SQL = _with(
    "SELECT file_name, coalesce(reason, 'ok') AS reason, count(*) AS lines FROM checked GROUP BY ALL", _VALIDATED
)

REPEATED_LINE_REPORT_SQL = """
SELECT value, count(*) AS copies, count(DISTINCT file_name) AS files,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM listing_lines
WHERE NOT regexp_matches(value, '^[ \\t\\n\\x0B\\f\\r]*$')
GROUP BY value HAVING count(*) >= 2"""

LATE_FILE_REPORT_SQL = f"""
SELECT file_name, day, first_loaded, lag_hours, lines FROM (
  SELECT file_name, {_DAY} AS day, min(loaded_at) AS first_loaded, count(*) AS lines,
         (epoch_us(min(loaded_at)) - epoch_us(CAST({_DAY} AS TIMESTAMP))) / 3600000000.0 AS lag_hours
  FROM listing_lines GROUP BY file_name
) WHERE lag_hours > 24"""

ADDRESS_PROVINCE_MAP_SQL = _with(
    f"SELECT DISTINCT f[len(f) - 3] AS address, {_province('f[len(f) - 3]')} AS province FROM split WHERE len(f) >= 6"
)

REVENUE_BY_CATEGORY_SQL = _with(
    "SELECT l1 AS label, CAST(sum(revenue) AS BIGINT) AS revenue FROM g3 WHERE revenue IS NOT NULL GROUP BY l1"
)

_CATEGORY_REVENUE = """,
cat AS (SELECT l1 AS label, CAST(sum(revenue) AS BIGINT) AS revenue FROM g3 WHERE revenue IS NOT NULL GROUP BY l1)"""

TOP_CATEGORY_REVENUE_JOB_SQL = _with(
    """SELECT CAST(row_number() OVER (ORDER BY revenue DESC, label) AS INTEGER) AS rank, label,
       CAST(revenue AS VARCHAR) AS value
FROM cat ORDER BY revenue DESC, label LIMIT 10""",
    _CATEGORY_REVENUE,
)

_PROVINCE_REVENUE = """,
prov AS (SELECT province, CAST(sum(revenue) AS BIGINT) AS revenue FROM lrev WHERE revenue IS NOT NULL GROUP BY province)"""

PROVINCE_REVENUE_JOB_SQL = _with("SELECT province, CAST(revenue AS VARCHAR) AS value FROM prov", _PROVINCE_REVENUE)

PROVINCE_REVENUE_SHARE_SQL = _with(
    """SELECT province, revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN revenue / CAST(sum(revenue) OVER () AS DOUBLE) END AS share
FROM prov""",
    _PROVINCE_REVENUE,
)

_PROVINCE_CATEGORY = """,
pc AS (SELECT province, l1 AS label, CAST(sum(revenue) AS BIGINT) AS revenue
       FROM g3 WHERE revenue IS NOT NULL GROUP BY province, l1)"""

REVENUE_BY_PROVINCE_CATEGORY_SQL = _with("SELECT province, label, revenue FROM pc", _PROVINCE_CATEGORY)

PROVINCE_CATEGORY_RANK_SQL = _with(
    """SELECT province, CAST(row_number() OVER (PARTITION BY province ORDER BY revenue DESC, label) AS INTEGER) AS rank,
       label, revenue FROM pc""",
    _PROVINCE_CATEGORY,
)

#: Listed provinces of the detail documents, in report order.
_LISTED = ", ".join(f"('{p}')" for p in (
    "黑龙江省", "福建省", "山西省", "江西省", "浙江省", "江苏省",
    "安徽省", "内蒙古自治区", "辽宁省", "河北省", "吉林省",
))

PROVINCE_CATEGORY_DETAIL_JOB_SQL = _with(
    f"""SELECT l.province, r.position, r.label, r.value
FROM (VALUES {_LISTED}) AS l(province)
LEFT JOIN (
  SELECT province, CAST(row_number() OVER (PARTITION BY province ORDER BY revenue DESC, label) AS INTEGER) AS position,
         label, CAST(revenue AS VARCHAR) AS value FROM pc
) r ON r.province = l.province""",
    _PROVINCE_CATEGORY,
)

REVENUE_BY_LEVEL2_CATEGORY_SQL = _with(
    "SELECT l1, l2, CAST(sum(revenue) AS BIGINT) AS revenue FROM g3 WHERE revenue IS NOT NULL GROUP BY l1, l2"
)

REVENUE_BY_LEVEL3_CATEGORY_SQL = _with(
    """SELECT l1, l2, l3, CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(sales) AS BIGINT) AS sales,
       count(*) AS lines FROM g3 WHERE revenue IS NOT NULL GROUP BY l1, l2, l3"""
)

CATEGORY_REVENUE_ROLLUP_SQL = _with(
    """SELECT CAST(3 - grouping(l1) - grouping(l2) - grouping(l3) AS INTEGER) AS depth, l1, l2, l3,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM g3 WHERE revenue IS NOT NULL GROUP BY ROLLUP (l1, l2, l3)"""
)

DAILY_CATEGORY_REVENUE_SQL = _with(
    f"""SELECT {_DAY} AS day, l1 AS label, CAST(sum(revenue) AS BIGINT) AS revenue, count(*) AS lines
FROM g3 WHERE revenue IS NOT NULL GROUP BY ALL"""
)

PROVINCE_PRICE_SUM_SQL = _with(
    """SELECT province, CAST(sum(coalesce(TRY_CAST(price AS DECIMAL(28, 6)), 0)) AS DECIMAL(28, 6)) AS price_sum
FROM lrev WHERE address <> '空' GROUP BY province"""
)

PRICE_BAND_ASSIGN_SQL = _with(
    f"""SELECT file_name, line_no, price, band_index, {_band_label('band_index')} AS band FROM (
  SELECT file_name, line_no, price, CAST({_band_index('price')} AS INTEGER) AS band_index FROM strict
) WHERE band_index IS NOT NULL"""
)

_BANDED = f""",
banded AS (
  SELECT *, CAST({_band_index('price')} AS INTEGER) AS band_index FROM strict WHERE sales IS NOT NULL
)"""

PRICE_BAND_SALES_SQL = _with(
    f"""SELECT band_index, {_band_label('band_index')} AS band, CAST(sum(sales) AS BIGINT) AS sales
FROM banded WHERE band_index IS NOT NULL GROUP BY band_index""",
    _BANDED,
)

PROVINCE_BAND_SALES_SQL = _with(
    f"""SELECT {_province('address')} AS province, band_index, {_band_label('band_index')} AS band,
       CAST(sum(sales) AS BIGINT) AS sales
FROM banded WHERE band_index IS NOT NULL GROUP BY ALL""",
    _BANDED,
)

CATEGORY_BAND_SALES_SQL = _with(
    f"""SELECT l1 AS label, band_index, {_band_label('band_index')} AS band, CAST(sum(sales) AS BIGINT) AS sales,
       count(*) AS lines
FROM (SELECT *, CAST({_band_index('price')} AS INTEGER) AS band_index FROM g3 WHERE sales IS NOT NULL)
WHERE band_index IS NOT NULL GROUP BY ALL"""
)

CATEGORY_PRICE_STATS_SQL = _with(
    """SELECT l1 AS label, count(*) AS n, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price,
       list_sort(list(price))[CAST(ceil(count(*) / 2) AS BIGINT)] AS median_price
FROM g3 WHERE price IS NOT NULL GROUP BY l1"""
)

PRICE_BAND_SALES_JOB_SQL = _with(
    f"""SELECT id, price, count FROM (
  SELECT s.id, s.price, coalesce(b.sales, s.count) AS count FROM band_count_store s
  LEFT JOIN bands b ON b.band = s.price
  UNION ALL
  SELECT CAST((SELECT coalesce(max(id), 0) FROM band_count_store) + row_number() OVER (ORDER BY band) AS INTEGER),
         band, sales
  FROM bands WHERE band NOT IN (SELECT price FROM band_count_store)
)""",
    _BANDED + f""",
bands AS (SELECT {_band_label('band_index')} AS band, CAST(sum(sales) AS BIGINT) AS sales
          FROM banded WHERE band_index IS NOT NULL GROUP BY band_index)""",
)

_STORED_TOTAL = (f"(CASE WHEN regexp_matches(value, '{_DEC}') "
                 f"THEN TRY_CAST(TRY_CAST(trim(value, {_TRIM}) AS DOUBLE) AS DECIMAL(28, 6)) END)")

PROVINCE_PRICE_TOTAL_JOB_SQL = _with(
    f"""SELECT coalesce(k.key, b.province) AS key,
  CASE WHEN b.province IS NULL THEN k.value
       ELSE CAST(CAST(coalesce({_STORED_TOTAL.replace('value', 'k.value')}, 0) + b.total AS DECIMAL(28, 6)) AS VARCHAR)
  END AS value
FROM province_kv k FULL JOIN batch b ON b.province = k.key""",
    """,
batch AS (SELECT province, CAST(sum(coalesce(TRY_CAST(price AS DECIMAL(28, 6)), 0)) AS DECIMAL(28, 6)) AS total
          FROM lrev WHERE address <> '空' GROUP BY province)""",
)

CATALOG_LABEL_COUNTS_SQL = """
SELECT f[2] AS label_name, count(*) AS lines
FROM (SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM catalog_lines)
WHERE len(f) = 3 GROUP BY f[2]"""

CATALOG_LABEL_LOAD_JOB_SQL = """
SELECT line_id, f[2] AS label_name
FROM (SELECT line_id, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM catalog_lines)
WHERE len(f) = 3"""

PERSON_LABEL_LOAD_JOB_SQL = """
SELECT line_id, regexp_replace(f[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS label
FROM (SELECT line_id, string_split(regexp_replace(value, ' +$', ''), ' ') AS f FROM person_lines)
WHERE len(f) >= 2"""

CATEGORY_DIMENSION_FLAT_SQL = """
SELECT t.id AS third_id, t.name AS l3, t.second_id, s.name AS l2, s.label_id, l.label AS l1
FROM third_store t
LEFT JOIN second_store s ON s.id = t.second_id
LEFT JOIN label_store l ON l.id = s.label_id"""

UNKNOWN_CATEGORY_LISTINGS_SQL = _with(
    """SELECT l1, l2, l3, missing_level, lines FROM (
  SELECT p.l1, p.l2, p.l3, p.lines,
    CASE WHEN NOT EXISTS (SELECT 1 FROM label_store l WHERE l.label = p.l1) THEN 1
         WHEN NOT EXISTS (SELECT 1 FROM second_store s JOIN label_store l ON l.id = s.label_id
                          WHERE s.name = p.l2 AND l.label = p.l1) THEN 2
         WHEN NOT EXISTS (SELECT 1 FROM third_store t JOIN second_store s ON s.id = t.second_id
                          JOIN label_store l ON l.id = s.label_id
                          WHERE t.name = p.l3 AND s.name = p.l2 AND l.label = p.l1) THEN 3 END AS missing_level
  FROM (SELECT l1, l2, l3, count(*) AS lines FROM g3 GROUP BY l1, l2, l3) p
) WHERE missing_level IS NOT NULL"""
)

PROVINCE_TOTAL_READ_SQL = f"SELECT key, {_STORED_TOTAL} AS total FROM province_kv"

PROVINCE_DETAIL_FIND_SQL = """
SELECT province, CAST(u.i AS INTEGER) AS position, detail[u.i].label AS label, detail[u.i].value AS value
FROM province_docs, LATERAL (SELECT unnest(range(1, len(detail) + 1)) AS i) u
WHERE province = '吉林省' AND detail IS NOT NULL"""

PROVINCE_TOTAL_DAILY_REPLAY_SQL = _with(
    f"""SELECT day, province,
  CAST(coalesce(b.base, 0) + sum(total) OVER (PARTITION BY province ORDER BY day) AS DECIMAL(28, 6)) AS total
FROM daily LEFT JOIN (SELECT key, {_STORED_TOTAL} AS base FROM province_kv) b ON b.key = daily.province""",
    f""",
daily AS (SELECT {_DAY} AS day, province, sum(coalesce(TRY_CAST(price AS DECIMAL(28, 6)), 0)) AS total
          FROM lrev WHERE address <> '空' GROUP BY ALL)""",
)

# --- dictionary segmentation, walked title by title with a recursive CTE ---

_WS_CLASS = "[ \\t\\n\\x0B\\f\\r]"

#: Strict-row titles segmented by the longest-lexicon-word rule.
SEGMENTED_CTES = f""",
lex AS (SELECT word, pos, length(word) AS n, left(word, 1) AS c1 FROM lexicon WHERE length(word) > 0),
titles AS (SELECT DISTINCT title FROM strict),
walk(title, position, rest, word) AS (
  SELECT title, -1, regexp_replace(title, '^{_WS_CLASS}+', ''), CAST(NULL AS VARCHAR) FROM titles
  UNION ALL
  SELECT title, position + 1, regexp_replace(substr(rest, length(tok) + 1), '^{_WS_CLASS}+', ''), tok FROM (
    SELECT w.title, w.position, w.rest,
      coalesce(
        (SELECT x.word FROM lex x WHERE x.c1 = left(w.rest, 1) AND starts_with(w.rest, x.word)
         ORDER BY x.n DESC LIMIT 1),
        nullif(regexp_extract(w.rest, '^[A-Za-z]+'), ''),
        nullif(regexp_extract(w.rest, '^[0-9]+'), ''),
        left(w.rest, 1)) AS tok
    FROM walk w WHERE w.rest <> ''
  )
),
terms AS (
  SELECT w.title, CAST(w.position AS INTEGER) AS position, w.word,
    coalesce(x.pos, CASE WHEN regexp_matches(w.word, '^[A-Za-z]+$') THEN 'en'
                         WHEN regexp_matches(w.word, '^[0-9]+$') THEN 'm' ELSE 'null' END) AS pos
  FROM walk w LEFT JOIN lex x ON x.word = w.word WHERE w.position >= 0
),
nouns AS (SELECT * FROM terms WHERE contains(pos, 'n') AND pos <> 'null'),
noun_counts AS (
  SELECT n.word, CAST(sum(t.lines) AS BIGINT) AS number
  FROM nouns n JOIN (SELECT title, count(*) AS lines FROM strict GROUP BY title) t ON t.title = n.title
  GROUP BY n.word
)"""

TITLE_SEGMENTATION_SQL = _with("SELECT title, position, word, pos FROM terms", SEGMENTED_CTES)

TITLE_NOUN_COUNTS_SQL = _with("SELECT word, number FROM noun_counts", SEGMENTED_CTES)

WORD_FREQUENCY_REPORT_JOB_SQL = _with(
    "SELECT row_number() OVER (ORDER BY number, word) AS position, word, number FROM noun_counts", SEGMENTED_CTES
)

WORD_COUNT_LOOKUP_SQL = _with(
    """SELECT c.word, coalesce(s.number, 0) AS number FROM noun_counts c
LEFT JOIN (SELECT word, list(number ORDER BY id DESC)[1] AS number FROM hot_word_store GROUP BY word) s ON s.word = c.word""",
    SEGMENTED_CTES,
)

HOT_WORD_JOB_SQL = _with(
    """SELECT s.id, s.word, CASE WHEN c.word IS NULL THEN s.number ELSE coalesce(f.number, 0) + c.number END AS number
FROM hot_word_store s
LEFT JOIN noun_counts c ON c.word = s.word
LEFT JOIN (SELECT word, list(number ORDER BY id)[1] AS number FROM hot_word_store GROUP BY word) f ON f.word = s.word
UNION ALL
SELECT (SELECT max(id) FROM hot_word_store) + row_number() OVER (ORDER BY word), word, number
FROM noun_counts WHERE word NOT IN (SELECT word FROM hot_word_store)""",
    SEGMENTED_CTES,
)

HOT_WORDS_BY_CATEGORY_SQL = _with(
    """SELECT label, CAST(rank AS INTEGER) AS rank, word, number FROM (
  SELECT label, word, number, row_number() OVER (PARTITION BY label ORDER BY number DESC, word) AS rank FROM (
    SELECT g.l1 AS label, n.word, CAST(count(*) AS BIGINT) AS number
    FROM g3 g JOIN nouns n ON n.title = g.title GROUP BY g.l1, n.word
  )
) WHERE rank <= 20""",
    SEGMENTED_CTES,
)

HOT_WORD_HEAVY_HITTERS_SQL = _with(
    "SELECT word, number FROM noun_counts WHERE number >= 0.001 * (SELECT sum(number) FROM noun_counts)",
    SEGMENTED_CTES,
)

TITLE_TFIDF_KEYWORDS_SQL = _with(
    """SELECT title, CAST(rank AS INTEGER) AS rank, word, score FROM (
  SELECT title, word, score, row_number() OVER (PARTITION BY title ORDER BY score DESC, word) AS rank FROM (
    SELECT tf.title, tf.word, tf.tf * ln((SELECT count(DISTINCT title) FROM strict WHERE title <> '') / df.df) AS score
    FROM (SELECT title, word, count(*) AS tf FROM nouns WHERE title <> '' GROUP BY title, word) tf
    JOIN (SELECT word, count(DISTINCT title) AS df FROM nouns WHERE title <> '' GROUP BY word) df ON df.word = tf.word
  )
) WHERE rank <= 15""",
    SEGMENTED_CTES,
)

HOT_WORD_DAILY_REPLAY_SQL = _with(
    f"""SELECT day, word,
  CAST(coalesce(b.base, 0) + sum(number) OVER (PARTITION BY word ORDER BY day) AS BIGINT) AS number
FROM (
  SELECT {_DAY} AS day, n.word, count(*) AS number FROM strict s JOIN nouns n ON n.title = s.title GROUP BY ALL
) d
LEFT JOIN (SELECT word AS w, list(number ORDER BY id)[1] AS base FROM hot_word_store GROUP BY word) b ON b.w = d.word""",
    SEGMENTED_CTES,
)

_EDGES_UNTIL_OCTOBER = tuple(100 if edge == 101 else edge for edge in DEFAULT_EDGES)

DATED_PRICE_BAND_JOB_SQL = _with(f"""
SELECT valid_from, CAST(i AS INTEGER) AS band_index, edges[i + 1] || '-' || edges[i + 2] AS band, CAST(sum(sales) AS BIGINT) AS sales
FROM (SELECT *, {_DAY} AS day FROM strict WHERE price IS NOT NULL AND sales IS NOT NULL) s
JOIN edges e ON s.day >= e.valid_from AND s.day < e.valid_to, range(23) r(i)
WHERE price >= edges[i + 1] AND price < edges[i + 2] GROUP BY ALL""", f""",
edges AS (
  SELECT DATE '2026-09-01' AS valid_from, DATE '2026-10-16' AS valid_to, {list(_EDGES_UNTIL_OCTOBER)} AS edges
  UNION ALL SELECT DATE '2026-10-16', DATE '9999-12-31', {list(DEFAULT_EDGES)}
)""")

CATEGORY_TREE_REVENUE_JOB_SQL = _with("""
SELECT array_to_string(parts[1:i], '--') AS node, CASE WHEN i > 1 THEN array_to_string(parts[1:i - 1], '--') END AS parent,
  CAST(i AS INTEGER) AS depth, CAST(sum(CASE WHEN i = len(parts) THEN revenue ELSE 0 END) AS BIGINT) AS own_revenue,
  CAST(sum(revenue) AS BIGINT) AS total_revenue
FROM (SELECT parts, revenue, unnest(range(1, len(parts) + 1)) AS i FROM (
  SELECT parts, TRY_CAST(trunc(price) AS BIGINT) * sales AS revenue FROM strict_parts WHERE price IS NOT NULL AND sales IS NOT NULL))
GROUP BY ALL""")

LISTING_SALE_PERIODS_SQL = _with(f"""
SELECT category_path, title, address, min(day) AS first_day, max(day) AS last_day, count(*) AS days
FROM (SELECT *, sum(CASE WHEN day - earlier <= 7 THEN 0 ELSE 1 END) OVER (PARTITION BY category_path, title, address ORDER BY day) AS period
  FROM (SELECT *, lag(day) OVER (PARTITION BY category_path, title, address ORDER BY day) AS earlier
    FROM (SELECT DISTINCT category_path, title, address, {_DAY} AS day FROM strict)))
GROUP BY category_path, title, address, period""")

MISPRICED_LISTING_LINES_SQL = _with("""
SELECT file_name, line_no, category_path, title, price, sales, usual_price
FROM (SELECT * FROM g3 WHERE price IS NOT NULL) JOIN (
  SELECT category_path, quantile_disc(price, 0.5) AS usual_price FROM g3 WHERE price IS NOT NULL GROUP BY category_path) USING (category_path)
WHERE usual_price > 0 AND (price > 16 * usual_price OR price < usual_price / 16)""")

SILENT_LISTING_STREAM_JOB_SQL = _with("""
SELECT category_path, title, address, loaded_at AS last_seen
FROM (SELECT *, lead(loaded_at) OVER (PARTITION BY category_path, title, address ORDER BY loaded_at) AS next_seen
  FROM (SELECT DISTINCT category_path, title, address, loaded_at FROM strict))
WHERE coalesce(next_seen, (SELECT max(loaded_at) FROM listing_lines)) - loaded_at > INTERVAL 336 HOURS""")

NEW_WORD_DISCOVERY_JOB_SQL = _with("""
SELECT s AS word, number, cohesion, least(before, after) AS freedom
FROM (
  SELECT c.s, c.number, min(c.number * (SELECT count(*) FROM chars) / (a.number::DOUBLE * b.number)) AS cohesion
  FROM counts c, range(1, 4) r(k), counts a, counts b
  WHERE length(c.s) BETWEEN 2 AND 4 AND c.number >= 5 AND k < length(c.s) AND a.s = c.s[1:k] AND b.s = c.s[k + 1:]
    AND c.s NOT IN (SELECT word FROM lexicon)
  GROUP BY c.s, c.number HAVING cohesion >= 50) found
JOIN (SELECT s, sum(-m / n * ln(m / n)) AS before FROM (
  SELECT s, count(*)::DOUBLE AS m, sum(count(*)) OVER (PARTITION BY s) AS n FROM texts GROUP BY s, coalesce(ahead, id)) GROUP BY s) USING (s)
JOIN (SELECT s, sum(-m / n * ln(m / n)) AS after FROM (
  SELECT s, count(*)::DOUBLE AS m, sum(count(*)) OVER (PARTITION BY s) AS n FROM texts GROUP BY s, coalesce(behind, id)) GROUP BY s) USING (s)
WHERE least(before, after) >= 1""", """,
runs AS MATERIALIZED (
  SELECT row_number() OVER () AS run_id, run
  FROM (SELECT unnest(regexp_extract_all(title, '[\\x{4E00}-\\x{9FFF}]+')) AS run FROM (SELECT DISTINCT title FROM strict))
),
chars AS MATERIALIZED (SELECT run_id, run, unnest(range(1, length(run) + 1)) AS i FROM runs),
texts AS MATERIALIZED (
  SELECT run[i:i + k - 1] AS s, run_id || ' ' || i AS id, CASE WHEN i > 1 THEN run[i - 1:i - 1] END AS ahead,
    CASE WHEN i + k <= length(run) THEN run[i + k:i + k] END AS behind
  FROM chars, range(1, 5) r(k) WHERE i + k - 1 <= length(run)
),
counts AS MATERIALIZED (SELECT s, count(*) AS number FROM texts GROUP BY s)""")

#: Query name -> reference SQL.
REFERENCE_SQL = {
    "goods_strict_parse": GOODS_STRICT_PARSE_SQL,
    "goods_lenient_parse": GOODS_LENIENT_PARSE_SQL,
    "three_level_goods": THREE_LEVEL_GOODS_SQL,
    "rejected_goods_lenient": REJECTED_GOODS_LENIENT_SQL,
    "listing_validation_job": LISTING_VALIDATION_JOB_SQL,
    "rejected_goods_strict": REJECTED_GOODS_STRICT_SQL,
    "file_reject_summary": FILE_REJECT_SUMMARY_SQL,
    "repeated_line_report": REPEATED_LINE_REPORT_SQL,
    "late_file_report": LATE_FILE_REPORT_SQL,
    "address_province_map": ADDRESS_PROVINCE_MAP_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "top_category_revenue_job": TOP_CATEGORY_REVENUE_JOB_SQL,
    "province_revenue_job": PROVINCE_REVENUE_JOB_SQL,
    "province_revenue_share": PROVINCE_REVENUE_SHARE_SQL,
    "revenue_by_province_category": REVENUE_BY_PROVINCE_CATEGORY_SQL,
    "province_category_rank": PROVINCE_CATEGORY_RANK_SQL,
    "province_category_detail_job": PROVINCE_CATEGORY_DETAIL_JOB_SQL,
    "revenue_by_level2_category": REVENUE_BY_LEVEL2_CATEGORY_SQL,
    "revenue_by_level3_category": REVENUE_BY_LEVEL3_CATEGORY_SQL,
    "category_revenue_rollup": CATEGORY_REVENUE_ROLLUP_SQL,
    "daily_category_revenue": DAILY_CATEGORY_REVENUE_SQL,
    "province_detail_find": PROVINCE_DETAIL_FIND_SQL,
    "catalog_label_counts": CATALOG_LABEL_COUNTS_SQL,
    "catalog_label_load_job": CATALOG_LABEL_LOAD_JOB_SQL,
    "person_label_load_job": PERSON_LABEL_LOAD_JOB_SQL,
    "category_dimension_flat": CATEGORY_DIMENSION_FLAT_SQL,
    "unknown_category_listings": UNKNOWN_CATEGORY_LISTINGS_SQL,
    "category_tree_revenue_job": CATEGORY_TREE_REVENUE_JOB_SQL,
    "listing_sale_periods": LISTING_SALE_PERIODS_SQL,
}

#: Streaming jobs whose final state equals a batch job's result.
REFERENCE_SQL.update({
})
REFERENCE_SQL = {k: v for k, v in REFERENCE_SQL.items() if v is not None}
