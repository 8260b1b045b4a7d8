"""Upkeep of budgets: requested merges and changes made by batch jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import changelog as C
from tallyspark.operators import merges as M
from tallyspark.plans.changelog_jobs import STATE_CTE
from tallyspark.plans.common import load
from tallyspark.session import cut_lineage, path_exists, shared_root, table_path, write_once, write_table


def apply_merges(spark: SparkSession, base: str) -> DataFrame:
    """Merge payees and categories as requested; writes the new payees, categories, rules and budgets."""
    payees, categories = load(spark, base, "payees"), load(spark, base, "categories")
    rows = M.mergeable_rows(payees, categories)
    merged = M.final_targets(M.accepted_requests(load(spark, base, "merge_requests"), rows))
    changed = cut_lineage(M.redirected(rows, merged))
    write_table(M.with_redirects(payees, changed, "payee"), "payees")
    write_table(M.with_redirects(categories, changed, "category"), "categories")
    write_table(M.rules_with_merges(load(spark, base, "rules"), merged), "rules")
    write_table(M.budgets_with_merges(load(spark, base, "budget_months"), merged, categories), "budget_months")
    return changed


APPLY_MERGES_SQL = """
WITH RECURSIVE dims AS (
  SELECT 'payee' AS kind, budget_id, id, target_id, tombstone,
    CASE WHEN transfer_acct IS NULL THEN 'ordinary' END AS side FROM payees
  UNION ALL
  SELECT 'category', budget_id, id, target_id, tombstone,
    CASE WHEN coalesce(is_income, false) THEN 'income' ELSE 'expense' END FROM categories
),
alive AS (SELECT * FROM dims WHERE NOT coalesce(tombstone, false)),
latest AS (
  SELECT r.kind, r.budget_id, r.source, r.target
  FROM merge_requests r
  JOIN alive s ON s.kind = r.kind AND s.budget_id = r.budget_id AND s.id = r.source
  JOIN alive t ON t.kind = r.kind AND t.budget_id = r.budget_id AND t.id = r.target
  WHERE r.source <> r.target AND s.side = t.side
  QUALIFY row_number() OVER (PARTITION BY r.kind, r.budget_id, r.source ORDER BY r.requested_at DESC, r.id DESC) = 1
),
reach AS (
  SELECT * FROM latest
  UNION
  SELECT r.kind, r.budget_id, r.source, l.target
  FROM reach r JOIN latest l ON l.kind = r.kind AND l.budget_id = r.budget_id AND l.source = r.target
),
counting AS (
  SELECT * FROM latest l WHERE NOT EXISTS (
    SELECT 1 FROM reach r WHERE r.kind = l.kind AND r.budget_id = l.budget_id AND r.source = l.source AND r.target = l.source)
),
walk AS (
  SELECT * FROM counting
  UNION
  SELECT w.kind, w.budget_id, w.source, c.target
  FROM walk w JOIN counting c ON c.kind = w.kind AND c.budget_id = w.budget_id AND c.source = w.target
),
merged AS (
  SELECT * FROM walk w WHERE NOT EXISTS (
    SELECT 1 FROM counting c WHERE c.kind = w.kind AND c.budget_id = w.budget_id AND c.source = w.target)
)
SELECT d.kind, d.budget_id, d.id, coalesce(o.target, n.target, d.target_id) AS target_id,
  CASE WHEN o.target IS NOT NULL THEN true ELSE d.tombstone END AS tombstone
FROM dims d
LEFT JOIN merged o ON o.kind = d.kind AND o.budget_id = d.budget_id AND o.source = d.id
LEFT JOIN merged n ON n.kind = d.kind AND n.budget_id = d.budget_id AND n.source = d.target_id
"""


def publish_ledger_changes(spark: SparkSession, base: str) -> DataFrame:
    """Messages that bring devices up to the ledger snapshot, appended to the change log once.

    The log is the ``change_messages`` table and the batches published since.  A
    run compares the ledger with all of it and publishes what still differs,
    so running again adds nothing and later edits form a new batch.  Each batch
    is named after the last message before it; a run that starts again after a
    stop finds its batch there.  Returns the messages that the table lacks, the
    latest of each field.
    """
    table = load(spark, base, "change_messages")
    columns = ["budget_id", "dataset", "row_id", "column_name", "value", "timestamp"]
    name = hashlib.md5(table_path(base, "change_messages").encode()).hexdigest()
    folder = f"{shared_root(spark)}/change_log_batches/{name}"
    lacking = table.select(*columns).limit(0)
    published = path_exists(spark, folder)
    if published:
        batches = spark.read.schema(lacking.schema).option("recursiveFileLookup", "true").parquet(folder)
        lacking = batches.join(table.select("timestamp"), "timestamp", "left_anti").select(*columns)
    log = table.select(*columns).unionByName(lacking)
    last = log.agg(F.max("timestamp")).first()[0]
    differing = C.differing_fields(load(spark, base, "ledger_transactions"), C.ledger_state(C.winning_cells(log)))
    differing = write_table(differing, "differing_fields")
    if not differing.isEmpty():
        batch = hashlib.md5(str(last).encode()).hexdigest()
        added = write_once(C.stamped_messages(differing, last), f"{folder}/{batch}").select(*columns)
        if not published:
            # One batch has one message per field.
            return added
        lacking = lacking.unionByName(added)
    latest = lacking.groupBy("budget_id", "dataset", "row_id", "column_name").agg(F.max(F.struct("timestamp", "value")).alias("m"))
    return latest.select("budget_id", "dataset", "row_id", "column_name", "m.value", "m.timestamp")


# The differing fields; their timestamps only have to be new, unique and in the log's form.
LEDGER_CHANGES_QUERY = "WITH " + STATE_CTE + """,
pairs AS (
  SELECT l.budget_id, l.id AS row_id, unnest([
    {'f': 'account', 'new': 'S:' || l.account, 'old': 'S:' || s.account},
    {'f': 'category', 'new': 'S:' || l.category, 'old': 'S:' || s.category},
    {'f': 'payee', 'new': 'S:' || l.payee, 'old': 'S:' || s.payee},
    {'f': 'notes', 'new': 'S:' || l.notes, 'old': 'S:' || s.notes},
    {'f': 'amount', 'new': 'N:' || l.amount, 'old': 'N:' || s.amount},
    {'f': 'date', 'new': 'N:' || strftime(l.date, '%Y%m%d'), 'old': 'N:' || strftime(s.date, '%Y%m%d')},
    {'f': 'cleared', 'new': 'N:' || l.cleared::INT, 'old': 'N:' || s.cleared::INT},
    {'f': 'tombstone', 'new': 'N:' || l.tombstone::INT, 'old': 'N:' || s.tombstone::INT}
  ]) AS x
  FROM ledger_transactions l LEFT JOIN state s ON s.budget_id = l.budget_id AND s.row_id = l.id
)
SELECT budget_id, 'transactions' AS dataset, row_id, x.f AS column_name, coalesce(x.new, '0:') AS value
FROM pairs WHERE x.new IS DISTINCT FROM x.old
"""
