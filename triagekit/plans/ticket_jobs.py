"""Ticket, review and log preparation jobs, and the balanced evaluation sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.text import percent
from triagekit.operators import prepare as pp
from triagekit.operators import sampling as sm
from triagekit.plans.common import Tables
from triagekit.session import new_run_dir
from triagekit.sources.sinks import merge_rows
from triagekit.sources.tables import table_columns

TICKET_COLUMNS = table_columns("tickets")

# The current version of each ticket (largest exported_at; equal rows are copies).
CURRENT_TICKETS_SQL = """
WITH cur AS (SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) = 1),
eligible AS (
  SELECT * FROM cur
  WHERE ticket_id IS NOT NULL AND opened_at IS NOT NULL AND exported_at IS NOT NULL AND channel IS NOT NULL
    AND text IS NOT NULL AND category_1 IS NOT NULL AND category_2 IS NOT NULL AND department IS NOT NULL
    AND old_category_2 IS NOT NULL
    AND category_2 IN (SELECT reporting_label FROM crosswalk)
),
q AS (SELECT count(DISTINCT category_2) AS classes, count(*) AS rows,
             CASE WHEN count(DISTINCT category_2) > 0 THEN 3000 // count(DISTINCT category_2) END AS quota
      FROM eligible),
strat AS (
  SELECT e.*, row_number() OVER (PARTITION BY category_2 ORDER BY md5('42:' || ticket_id), ticket_id) AS rank_in_class
  FROM eligible e QUALIFY rank_in_class <= (SELECT quota FROM q)
),
rest AS (SELECT * FROM eligible WHERE ticket_id NOT IN (SELECT ticket_id FROM strat)),
topup AS (
  SELECT r.*, row_number() OVER (ORDER BY md5('42:topup:' || ticket_id), ticket_id) AS topup_rank
  FROM rest r QUALIFY topup_rank <= greatest(0, least(3000, (SELECT rows FROM q)) - (SELECT count(*) FROM strat))
)
"""


def _eligible(t: Tables) -> DataFrame:
    """Eligible ticket keys, checkpointed once because the quota, the draws
    and the exclusions all read them; transcripts never take part."""
    return sm.checkpointed(pp.eligible_keys(t.tickets, t.crosswalk))


def draw_balanced_sample(tickets: DataFrame, crosswalk: DataFrame, target: int = sm.DEFAULT_TARGET,
                         seed: int = sm.DEFAULT_SEED) -> DataFrame:
    """The balanced sample with full ticket rows and ``drawn``: drawn on keys,
    then joined to the tickets by a broadcast of at most ``target`` keys."""
    sample, _ = sm.balanced_sample(pp.eligible_keys(tickets, crosswalk), target, seed)
    return pp.attach_tickets(tickets, sample)


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Ticket rows with no null in any column."""
    return Tables(spark, root).tickets.dropna("any").select("ticket_id", "exported_at", "category_2", "old_category_2")


DROP_INCOMPLETE_SQL = """
SELECT ticket_id, exported_at, category_2, old_category_2 FROM tickets
WHERE ticket_id IS NOT NULL AND opened_at IS NOT NULL AND exported_at IS NOT NULL AND channel IS NOT NULL
  AND text IS NOT NULL AND category_1 IS NOT NULL AND category_2 IS NOT NULL AND department IS NOT NULL
  AND old_category_2 IS NOT NULL
"""


def filter_known_labels(spark: SparkSession, root: str) -> DataFrame:
    """Ticket rows whose class the crosswalk can report."""
    t = Tables(spark, root)
    return pp.filter_known_labels(t.tickets, t.crosswalk).select("ticket_id", "exported_at", "category_2")


FILTER_KNOWN_LABELS_SQL = """
SELECT ticket_id, exported_at, category_2 FROM tickets WHERE category_2 IN (SELECT reporting_label FROM crosswalk)
"""


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Current tickets per class, largest first, with the total."""
    from pyspark.sql import Window

    counts = sm.class_counts(pp.current_tickets(Tables(spark, root).tickets))
    return counts.select(
        "category_2", "tickets", F.sum("tickets").over(Window.partitionBy()).cast("long").alias("total"),
        F.row_number().over(Window.orderBy(F.desc("tickets"), F.col("category_2").asc_nulls_last()))
        .cast("int").alias("class_rank"),
    )


LABEL_DISTRIBUTION_SQL = CURRENT_TICKETS_SQL + """
SELECT category_2, count(*)::BIGINT AS tickets, (sum(count(*)) OVER ())::BIGINT AS total,
       (row_number() OVER (ORDER BY count(*) DESC, category_2 ASC NULLS LAST))::INTEGER AS class_rank
FROM cur GROUP BY category_2
"""


def class_quota(spark: SparkSession, root: str, target: int = sm.DEFAULT_TARGET) -> DataFrame:
    """Eligible classes and rows, and the per-class quota of a balanced sample."""
    t = Tables(spark, root)
    agg = pp.eligible_keys(t.tickets, t.crosswalk).agg(F.count_distinct("category_2").alias("classes"), F.count(F.lit(1)).alias("rows"))
    return agg.select(
        "classes", "rows",
        F.when(F.col("classes") > 0, F.floor(F.lit(target) / F.col("classes")).cast("long")).alias("quota"),
    )


CLASS_QUOTA_SQL = CURRENT_TICKETS_SQL + "SELECT classes::BIGINT AS classes, rows::BIGINT AS rows, quota::BIGINT AS quota FROM q"


def stratified_sample(spark: SparkSession, root: str, target: int = sm.DEFAULT_TARGET,
                      seed: int = sm.DEFAULT_SEED) -> DataFrame:
    """Exactly min(class size, quota) tickets per class, seeded."""
    eligible = _eligible(Tables(spark, root))
    _, _, quota = sm.quota_for(eligible, target)
    out = sm.stratified_sample(eligible, quota or 0, seed)
    return out.select("ticket_id", "category_2", F.col("rank_in_class").cast("int"))


STRATIFIED_SAMPLE_SQL = CURRENT_TICKETS_SQL + "SELECT ticket_id, category_2, rank_in_class::INTEGER AS rank_in_class FROM strat"


def exclude_sampled(spark: SparkSession, root: str) -> DataFrame:
    """Eligible tickets the stratified sample has not drawn."""
    eligible = _eligible(Tables(spark, root))
    _, _, quota = sm.quota_for(eligible)
    strat = sm.stratified_sample(eligible, quota or 0)
    return sm.exclude_sampled(eligible, strat).select("ticket_id", "category_2")


EXCLUDE_SAMPLED_SQL = CURRENT_TICKETS_SQL + "SELECT ticket_id, category_2 FROM rest"


def topup_sample(spark: SparkSession, root: str, target: int = sm.DEFAULT_TARGET,
                 seed: int = sm.DEFAULT_SEED) -> DataFrame:
    """The uniform top-up that fills the stratified sample up to the target."""
    eligible = _eligible(Tables(spark, root))
    _, rows, quota = sm.quota_for(eligible, target)
    strat = sm.stratified_sample(eligible, quota or 0, seed)
    remaining = max(0, min(target, rows) - strat.count())
    return sm.topup_sample(eligible, strat, remaining, seed).select("ticket_id", "category_2", "topup_rank")


TOPUP_SAMPLE_SQL = CURRENT_TICKETS_SQL + "SELECT ticket_id, category_2, topup_rank::INTEGER AS topup_rank FROM topup"


def balanced_eval_set(spark: SparkSession, root: str, target: int = sm.DEFAULT_TARGET,
                      seed: int = sm.DEFAULT_SEED) -> DataFrame:
    """The seeded class-balanced sample; publishes it and its class counts."""
    t = Tables(spark, root)
    sample = draw_balanced_sample(t.tickets, t.crosswalk, target, seed)
    out = new_run_dir(spark, "balanced_eval_set")
    cols = ["ticket_id", "text", "category_1", "category_2", "department", "drawn"]
    sample.select(*cols).write.parquet(f"{out}/sample")
    written = spark.read.parquet(f"{out}/sample")
    from pyspark.sql import Window

    counts = sm.class_counts(written).withColumn("total", F.sum("tickets").over(Window.partitionBy()))
    counts.orderBy(F.desc("tickets"), "category_2").write.parquet(f"{out}/class_counts")
    return written


BALANCED_EVAL_SET_SQL = CURRENT_TICKETS_SQL + """
SELECT ticket_id, text, category_1, category_2, department, 'stratified' AS drawn FROM strat
UNION ALL
SELECT ticket_id, text, category_1, category_2, department, 'topup' FROM topup
"""


def sample_per_class(spark: SparkSession, root: str, n: int = 1, seed: int = sm.DEFAULT_SEED) -> DataFrame:
    """A fixed small number of tickets from every class, for a smoke run."""
    eligible = _eligible(Tables(spark, root))
    return sm.stratified_sample(eligible, n, seed).select("ticket_id", "category_2",
                                                          F.col("rank_in_class").cast("int"))


SAMPLE_PER_CLASS_SQL = CURRENT_TICKETS_SQL + """
SELECT ticket_id, category_2,
       (row_number() OVER (PARTITION BY category_2 ORDER BY md5('42:' || ticket_id), ticket_id))::INTEGER AS rank_in_class
FROM eligible QUALIFY rank_in_class <= 1
"""


def sample_exact(spark: SparkSession, root: str, n: int = sm.DEFAULT_TARGET, seed: int = sm.DEFAULT_SEED) -> DataFrame:
    """Exactly n tickets with a transcript, uniformly and repeatably."""
    narrow = Tables(spark, root).tickets.select("ticket_id", "exported_at", F.col("text").isNotNull().alias("_has_text"))
    cur = pp.current_tickets(narrow).where("_has_text")
    return sm.top_n(cur.select("ticket_id"), n, sm.draw_key(seed), "draw_rank")


SAMPLE_EXACT_SQL = CURRENT_TICKETS_SQL + """
SELECT ticket_id, (row_number() OVER (ORDER BY md5('42:' || ticket_id), ticket_id))::INTEGER AS draw_rank
FROM cur WHERE text IS NOT NULL QUALIFY draw_rank <= 3000
"""


def seeded_shuffle(spark: SparkSession, root: str, seed: int = sm.DEFAULT_SEED) -> DataFrame:
    """The balanced sample in a repeatable random order."""
    sample, _ = sm.balanced_sample(_eligible(Tables(spark, root)), seed=seed, checkpoint=False)
    return sm.shuffled(sample.select("ticket_id"), seed)


SEEDED_SHUFFLE_SQL = CURRENT_TICKETS_SQL + """
SELECT ticket_id, (row_number() OVER (ORDER BY md5('42:shuffle:' || ticket_id), ticket_id))::INTEGER AS position
FROM (SELECT ticket_id FROM strat UNION ALL SELECT ticket_id FROM topup)
"""


def label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often a ticket's label before correction equals the corrected one."""
    cur = pp.current_tickets(Tables(spark, root).tickets)
    compared = F.col("old_category_2").isNotNull() & F.col("category_2").isNotNull()
    agg = cur.agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(compared).alias("compared"),
        F.count_if(compared & (F.col("old_category_2") == F.col("category_2"))).alias("agreeing"),
    )
    return agg.select("tickets", "compared", "agreeing", percent("agreeing", "compared").alias("agreement_percentage"))


LABEL_AGREEMENT_SQL = CURRENT_TICKETS_SQL + """
SELECT count(*)::BIGINT AS tickets,
       count(*) FILTER (WHERE old_category_2 IS NOT NULL AND category_2 IS NOT NULL)::BIGINT AS compared,
       count(*) FILTER (WHERE old_category_2 = category_2)::BIGINT AS agreeing,
       CASE WHEN count(*) FILTER (WHERE old_category_2 IS NOT NULL AND category_2 IS NOT NULL) > 0
            THEN 100.0::DOUBLE * count(*) FILTER (WHERE old_category_2 = category_2)
                 / count(*) FILTER (WHERE old_category_2 IS NOT NULL AND category_2 IS NOT NULL) END
         AS agreement_percentage
FROM cur
"""


# ---------------------------------------------------------------- ingest and upserts

def ingest_batch(tickets: DataFrame) -> DataFrame:
    """Placeholders nulled, exact repeats dropped, ``reason`` set for rows to quarantine."""
    cleaned = pp.null_placeholders(tickets).dropDuplicates()
    return cleaned.withColumn("reason", pp.quarantine_reason())


def ingest_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Load the ticket exports under the declared schema; publish the clean
    table, the quarantined rows with their reason and the row counts; return
    the clean rows."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "ingest_tickets")
    staged = ingest_batch(t.tickets)
    staged.write.partitionBy("reason").parquet(f"{out}/staged")
    staged = spark.read.parquet(f"{out}/staged")
    read_rows = t.tickets.count()
    by_reason = {r.reason: r.rows for r in staged.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).collect()}
    clean_rows = by_reason.pop(None, 0)
    counts = [("read", read_rows), ("clean", clean_rows), ("quarantined", sum(by_reason.values()))]
    counts += [(f"quarantined:{reason}", n) for reason, n in sorted(by_reason.items())]
    spark.createDataFrame(counts, "stage STRING, rows BIGINT").write.parquet(f"{out}/counts")
    quarantine = staged.where(F.col("reason").isNotNull())
    quarantine.select(*TICKET_COLUMNS, "reason").write.parquet(f"{out}/quarantine")
    clean = staged.where(F.col("reason").isNull()).select(*TICKET_COLUMNS)
    return clean


_PLACEHOLDER = ("CASE WHEN lower(regexp_replace({c}, '^[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+$', '', 'g')) "
                "IN ('', 'n/a', 'na', 'null', 'none') THEN NULL ELSE {c} END AS {c}")

INGEST_TICKETS_SQL = f"""
WITH staged AS (
  SELECT DISTINCT ticket_id, opened_at, exported_at, channel, text,
         {_PLACEHOLDER.format(c='category_1')}, {_PLACEHOLDER.format(c='category_2')},
         {_PLACEHOLDER.format(c='department')}, {_PLACEHOLDER.format(c='old_category_2')}
  FROM tickets
)
SELECT * FROM staged
WHERE text IS NOT NULL AND regexp_matches(text, '[^\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]') AND category_2 IS NOT NULL
"""


def upsert_tickets(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the monthly exports into ``table`` (default: a new one), which holds a row per ticket_id."""
    return merge_tickets(Tables(spark, root).tickets, table or f"{new_run_dir(spark, 'upsert_tickets')}/tickets")


def merge_tickets(exports: DataFrame, table_dir: str) -> DataFrame:
    """Merge exports into the ticket table in ``table_dir``; the latest export of a ticket wins."""
    return merge_rows(exports.select(*TICKET_COLUMNS), table_dir, ["ticket_id"], pp.current_tickets)


UPSERT_TICKETS_SQL = CURRENT_TICKETS_SQL + "SELECT * FROM cur"


def upsert_reviews(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Each ticket's current review mark, merged into ``table`` (default: a new one)."""
    stored = merge_reviews(Tables(spark, root).reviews, table or f"{new_run_dir(spark, 'upsert_reviews')}/reviews")
    return pp.current_reviews(stored).select("ticket_id", "wrong_gt", "reviewer", "reviewed_at", "disputed")


def merge_reviews(marks: DataFrame, table_dir: str) -> DataFrame:
    """Merge review marks into the table in ``table_dir``; the latest mark of a ticket wins."""
    return merge_rows(marks, table_dir, ["ticket_id"], pp.current_reviews)


CURRENT_REVIEWS_SQL = """
WITH rv AS (
  SELECT *, wrong_gt IS NOT NULL AS disputed FROM reviews
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY reviewed_at DESC, (wrong_gt IS NOT NULL) DESC,
                                                  wrong_gt DESC NULLS LAST, reviewer DESC NULLS LAST) = 1
)
"""

UPSERT_REVIEWS_SQL = CURRENT_REVIEWS_SQL + "SELECT ticket_id, wrong_gt, reviewer, reviewed_at, disputed FROM rv"


def dispute_rate_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Per true class: tickets, reviewed tickets and currently disputed ones."""
    t = Tables(spark, root)
    cur = pp.current_tickets(t.tickets).select("ticket_id", "category_2")
    marks = pp.current_reviews(t.reviews).select("ticket_id", "disputed")
    joined = cur.join(marks, "ticket_id", "left")
    agg = joined.groupBy("category_2").agg(
        F.count(F.lit(1)).alias("tickets"), F.count("disputed").alias("reviewed"),
        F.count_if("disputed").alias("disputed"),
    ).where(F.col("reviewed") > 0)
    return agg.select("category_2", "tickets", "reviewed", "disputed",
                      percent("disputed", "reviewed").alias("dispute_rate"))


DISPUTE_RATE_BY_CLASS_SQL = CURRENT_TICKETS_SQL.replace("WITH cur AS", CURRENT_REVIEWS_SQL.strip() + ",\ncur AS") + """
SELECT c.category_2, count(*)::BIGINT AS tickets, count(rv.ticket_id)::BIGINT AS reviewed,
       count(*) FILTER (WHERE rv.disputed)::BIGINT AS disputed,
       100.0::DOUBLE * count(*) FILTER (WHERE rv.disputed) / count(rv.ticket_id) AS dispute_rate
FROM cur c LEFT JOIN rv ON rv.ticket_id = c.ticket_id
GROUP BY c.category_2 HAVING count(rv.ticket_id) > 0
"""


def filter_trusted_labels(spark: SparkSession, root: str) -> DataFrame:
    """Stored summaries of tickets whose truth no reviewer disputed."""
    t = Tables(spark, root)
    kept = t.summaries.join(pp.disputed_tickets(t.reviews), "ticket_id", "left_anti")
    return kept.select("ticket_id", "prompt_version", "model", "written_at")


FILTER_TRUSTED_LABELS_SQL = """
SELECT ticket_id, prompt_version, model, written_at FROM summaries
WHERE ticket_id NOT IN (SELECT ticket_id FROM reviews WHERE wrong_gt IS NOT NULL)
"""


def dedupe_run_results(spark: SparkSession, root: str) -> DataFrame:
    """Each run's last written row per ticket."""
    runs = Tables(spark, root).run_results
    return pp.latest_per_key(runs, ["run_id", "ticket_id"], [F.col("row_no").desc()]).select(
        "run_id", "ticket_id", "row_no", "gt_category_1", "gt_category_2", "gt_department", "summary", "level_1",
        "level_2", "level_1_scored", "level_2_scored", "finished_at")


DEDUPE_RUN_RESULTS_SQL = """
SELECT run_id, ticket_id, row_no, gt_category_1, gt_category_2, gt_department, summary, level_1, level_2,
       level_1_scored, level_2_scored, finished_at
FROM run_results QUALIFY row_number() OVER (PARTITION BY run_id, ticket_id ORDER BY row_no DESC) = 1
"""


def dedupe_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One usable summary per ticket, prompt version and model."""
    s = Tables(spark, root).summaries
    return pp.latest_summaries(s, ["ticket_id", "prompt_version", "model"]).select(
        "ticket_id", "prompt_version", "model", "summary", "prompt_tokens", "completion_tokens", "total_tokens",
        "written_at")


DEDUPE_SUMMARIES_SQL = """
SELECT ticket_id, prompt_version, model, summary, prompt_tokens, completion_tokens, total_tokens, written_at
FROM summaries WHERE summary IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id, prompt_version, model ORDER BY written_at DESC, summary DESC) = 1
"""


def assemble_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """One user/agent transcript per conversation."""
    return pp.transcripts(Tables(spark, root).conversations)


ASSEMBLE_TRANSCRIPTS_SQL = """
SELECT conv_id,
       string_agg(CASE WHEN role = 'assistant' THEN 'agent' ELSE role END || ': ' || coalesce(text, ''), chr(10)
                  ORDER BY turn, CASE WHEN role = 'assistant' THEN 'agent' ELSE role END || ': ' || coalesce(text, ''))
         AS text,
       count(*)::BIGINT AS turns
FROM conversations WHERE role IS DISTINCT FROM 'system' GROUP BY conv_id
"""
