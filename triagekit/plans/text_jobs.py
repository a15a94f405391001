"""Per-value text jobs: label cleaning and case keys, transcript tidying,
reply parsing and prompt rendering over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.backends.prompts import CLASSIFIER_PROMPT
from triagekit.functions import replies as rp
from triagekit.functions import text as tf
from triagekit.operators import taxonomy as tx
from triagekit.plans.common import Tables


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ticket class and business-tree child with its cleaned form."""
    t = Tables(spark, root)
    values = t.tickets.select(F.col("category_2").alias("value")).unionByName(
        t.business_tree.select(F.col("child").alias("value"))).distinct()
    return values.select("value", tf.clean_label("value").alias("cleaned"))


CLEAN_TEXT_SQL = """
SELECT value, regexp_replace(lower(value), '[^\\p{L}\\p{N}_\\s\\p{Z}\\x{0B}\\x{85}]', '', 'g') AS cleaned
FROM (SELECT category_2 AS value FROM tickets UNION SELECT child FROM business_tree)
"""


def fold_label_case(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct recorded level-1 reply with its upper- and lower-case keys."""
    replies = Tables(spark, root).run_results.select("level_1").distinct()
    return replies.select("level_1", tf.upper_key("level_1").alias("upper_key"),
                          tf.lower_key("level_1").alias("lower_key"))


FOLD_LABEL_CASE_SQL = """
SELECT level_1, upper(level_1) AS upper_key, lower(level_1) AS lower_key
FROM (SELECT DISTINCT level_1 FROM run_results)
"""


def sanitize_text(spark: SparkSession, root: str) -> DataFrame:
    """Each ticket row's text with CRLF as LF and a lone CR as backslash-r."""
    tickets = Tables(spark, root).tickets
    return tickets.select("ticket_id", "exported_at", tf.sanitize_text("text").alias("text_sanitized"))


SANITIZE_TEXT_SQL = """
SELECT ticket_id, exported_at, replace(replace(text, chr(13) || chr(10), chr(10)), chr(13), '\\r') AS text_sanitized
FROM tickets
"""


def normalize_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Each ticket row's text with unified line ends, no blank runs, trimmed lines."""
    tickets = Tables(spark, root).tickets
    return tickets.select("ticket_id", "exported_at", tf.normalize_whitespace("text").alias("text_tidy"))


NORMALIZE_WHITESPACE_SQL = """
SELECT ticket_id, exported_at,
  array_to_string(list_transform(
    string_split(regexp_replace(replace(replace(text, chr(13) || chr(10), chr(10)), chr(13), chr(10)),
                                chr(10) || '+', chr(10), 'g'), chr(10)),
    lambda x: regexp_replace(x, '^[\\s\\p{Z}\\x{0B}\\x{85}]+|[\\s\\p{Z}\\x{0B}\\x{85}]+$', '', 'g')), chr(10)) AS text_tidy
FROM tickets
"""


def double_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Each summary row with its quotes doubled, as hand-escaped CSV text."""
    s = Tables(spark, root).summaries
    return s.select("ticket_id", "prompt_version", "written_at", tf.double_quotes("summary").alias("summary_doubled"))


DOUBLE_QUOTES_SQL = """
SELECT ticket_id, prompt_version, written_at, replace(summary, '"', '""') AS summary_doubled FROM summaries
"""


def summary_fields(spark: SparkSession, root: str) -> DataFrame:
    """The labelled sections of each run row's summary as columns."""
    runs = Tables(spark, root).run_results
    return runs.select(
        "run_id", "row_no", *[rp.summary_section("summary", name).alias(name) for name, _, _ in rp.SUMMARY_SECTIONS]
    )


def _scored_levels(runs: DataFrame) -> DataFrame:
    levels = F.explode(F.array(
        F.struct(F.lit(1).alias("level"), F.col("level_1_scored").alias("reply")),
        F.struct(F.lit(2).alias("level"), F.col("level_2_scored").alias("reply")),
    ))
    return runs.select("run_id", "row_no", levels.alias("x")).where(F.col("x.reply").isNotNull()).select(
        "run_id", "row_no", F.col("x.level").cast("int").alias("level"), F.col("x.reply").alias("reply"))


def parse_scored_reply(spark: SparkSession, root: str) -> DataFrame:
    """Each scored reply read into category, confidence and validity."""
    levels = _scored_levels(Tables(spark, root).run_results)
    parsed = levels.withColumn("p", rp.parse_scored_reply("reply"))
    return parsed.select("run_id", "row_no", "level", F.col("p.category").alias("category"),
                         F.col("p.confidence").alias("confidence"), F.col("p.valid").alias("valid"))


_LEVELS_SQL = """
WITH lv AS (
  SELECT run_id, row_no, 1::INTEGER AS level, level_1_scored AS reply FROM run_results WHERE level_1_scored IS NOT NULL
  UNION ALL
  SELECT run_id, row_no, 2::INTEGER, level_2_scored FROM run_results WHERE level_2_scored IS NOT NULL
),
body AS (
  SELECT *, CASE WHEN regexp_matches(t, '(?s)^```[A-Za-z0-9_+-]*[ \\t]*\\r?\\n?(.*?)\\s*```$')
                 THEN regexp_extract(t, '(?s)^```[A-Za-z0-9_+-]*[ \\t]*\\r?\\n?(.*?)\\s*```$', 1) ELSE t END AS b
  FROM (SELECT *, regexp_replace(reply, '^\\s+|\\s+$', '', 'g') AS t FROM lv)
),
guarded AS (SELECT *, CASE WHEN json_valid(b) THEN b ELSE 'null' END AS g FROM body),
parsed AS (
  SELECT run_id, row_no, level, json_type(g) = 'OBJECT' AS valid,
         CASE WHEN json_type(g) = 'OBJECT' THEN json_extract_string(g, '$.category') END AS category,
         CASE WHEN json_type(g) = 'OBJECT' THEN TRY_CAST(json_extract_string(g, '$.confidence') AS DOUBLE) END
           AS raw_confidence
  FROM guarded
),
conf AS (SELECT *, CASE WHEN raw_confidence BETWEEN 1 AND 100 THEN raw_confidence END AS confidence FROM parsed)
"""

PARSE_SCORED_REPLY_SQL = _LEVELS_SQL + "SELECT run_id, row_no, level, category, confidence, valid FROM conf"


def confidence_band(spark: SparkSession, root: str) -> DataFrame:
    """Each scored reply's confidence and its band of twenty."""
    levels = _scored_levels(Tables(spark, root).run_results)
    conf = levels.withColumn("confidence", rp.confidence_of("reply"))
    return conf.select("run_id", "row_no", "level", "confidence", rp.confidence_band("confidence").alias("band"))


CONFIDENCE_BAND_SQL = _LEVELS_SQL + """
SELECT run_id, row_no, level, confidence,
       CASE WHEN confidence IS NULL THEN NULL WHEN confidence <= 20 THEN 'very low' WHEN confidence <= 40 THEN 'low'
            WHEN confidence <= 60 THEN 'moderate' WHEN confidence <= 80 THEN 'high' ELSE 'very high' END AS band
FROM conf
"""


def level1_menu_text(sheet: DataFrame) -> str:
    """The parent menu as one string; bounded by the size of the taxonomy."""
    row = tx.level1_menu(sheet).first()
    return row.menu or ""


def render_prompt(spark: SparkSession, root: str, template: str = CLASSIFIER_PROMPT) -> DataFrame:
    """The request a first-level classification sends for each stored summary:
    the menu placed in the system prompt, the summary as user text.

    The menu is one small string, so it becomes a literal and the system
    prompt is constant-folded.
    """
    t = Tables(spark, root)
    system = template.replace("{context}", level1_menu_text(t.taxonomy_sheet))
    s = t.summaries.where(F.col("summary").isNotNull())
    return s.select("ticket_id", "prompt_version", "written_at", F.lit(system).alias("system"),
                    F.col("summary").alias("user"))


def render_prompt_sql(template: str = CLASSIFIER_PROMPT) -> str:
    """Reference SQL of :func:`render_prompt` for a template."""
    from triagekit.plans.taxonomy_jobs import FILLED_SHEET_SQL

    literal = "'" + template.replace("'", "''") + "'"
    return FILLED_SHEET_SQL + f""",
menu AS (SELECT string_agg(ordinal || '. ' || label || ':' || description || chr(10) || chr(10), '' ORDER BY ordinal)
              AS m FROM descriptions WHERE level = 1)
SELECT s.ticket_id, s.prompt_version, s.written_at, replace({literal}, '{{context}}', menu.m) AS system,
       s.summary AS user
FROM summaries s, menu WHERE s.summary IS NOT NULL
"""


RENDER_PROMPT_SQL = render_prompt_sql()
