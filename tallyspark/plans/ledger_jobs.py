"""Ledger jobs: cleaned and resolved ledgers, registers, audits and lookups.

Each job reads the tables it needs from ``base`` and returns a DataFrame
with a fixed schema.  Jobs that produce a durable table (the cleaned
ledger, the repaired snapshot, the CSV export) write it under the shared
output root and return what was written, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators import ledger as L
from tallyspark.operators import registers as R
from tallyspark.plans.common import (
    AS_OF,
    DIMENSIONS_CTE,
    LIVE_LEDGER_CTE,
    RESOLVED_LEDGER_CTE,
    live,
    load,
    resolved,
)
from tallyspark.session import cut_lineage, new_output_path, write_table

RESOLVED_COLUMNS = [
    "budget_id", "id", "is_parent", "is_child", "parent_id", "account", "category", "amount",
    "payee", "notes", "date", "transfer_id", "sort_order", "cleared", "reconciled",
    "starting_balance_flag", "schedule",
]


def live_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned ledger, written as a table partitioned by month."""
    df = live(spark, base).withColumn("month", F.trunc("date", "month"))
    written = write_table(df, "live_ledger", partition_by=["month"])
    return written.select(*L.LIVE_COLUMNS)


LIVE_LEDGER_SQL = "WITH " + LIVE_LEDGER_CTE + "SELECT * FROM live_ledger"


def resolved_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Live ledger with merged payees and categories redirected."""
    return resolved(spark, base).select(*RESOLVED_COLUMNS)


RESOLVED_LEDGER_SQL = (
    "WITH " + RESOLVED_LEDGER_CTE + "SELECT " + ", ".join(RESOLVED_COLUMNS) + " FROM resolved_ledger"
)


def account_balances(spark: SparkSession, base: str) -> DataFrame:
    return R.account_balances(live(spark, base), load(spark, base, "accounts"))


ACCOUNT_BALANCES_SQL = "WITH " + LIVE_LEDGER_CTE + """,
agg AS (
  SELECT budget_id, account, sum(amount) AS balance,
    sum(CASE WHEN cleared THEN amount ELSE 0 END) AS cleared,
    sum(CASE WHEN cleared THEN 0 ELSE amount END) AS uncleared, count(*) AS n_rows
  FROM live_ledger WHERE NOT is_parent GROUP BY budget_id, account
)
SELECT a.budget_id, a.id AS account,
  coalesce(g.balance, 0)::BIGINT AS balance, coalesce(g.cleared, 0)::BIGINT AS cleared,
  coalesce(g.uncleared, 0)::BIGINT AS uncleared, coalesce(g.n_rows, 0)::BIGINT AS n_rows
FROM accounts a LEFT JOIN agg g ON g.budget_id = a.budget_id AND g.account = a.id
"""


def running_balance(spark: SparkSession, base: str) -> DataFrame:
    return R.running_balance(live(spark, base))


RUNNING_BALANCE_SQL = "WITH " + LIVE_LEDGER_CTE + """,
ordered AS (
  SELECT budget_id, id, account, date, amount,
    row_number() OVER w AS register_pos,
    sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance_after
  FROM live_ledger WHERE NOT is_parent
  WINDOW w AS (PARTITION BY budget_id, account
               ORDER BY date, starting_balance_flag DESC, sort_order ASC NULLS FIRST, id DESC)
)
SELECT budget_id, id, account, date, amount, register_pos::BIGINT AS register_pos,
  (balance_after - amount)::BIGINT AS balance_before, balance_after::BIGINT AS balance_after
FROM ordered
"""


def audit_splits(spark: SparkSession, base: str) -> DataFrame:
    return R.audit_splits(live(spark, base))


AUDIT_SPLITS_SQL = "WITH " + LIVE_LEDGER_CTE + """,
kids AS (
  SELECT budget_id, parent_id, sum(amount) AS s, count(*) AS n
  FROM live_ledger WHERE is_child GROUP BY budget_id, parent_id
)
SELECT p.budget_id, p.id AS parent_id, p.amount, coalesce(k.s, 0)::BIGINT AS children_sum,
  (p.amount - coalesce(k.s, 0))::BIGINT AS difference, coalesce(k.n, 0)::BIGINT AS n_children
FROM live_ledger p LEFT JOIN kids k ON k.budget_id = p.budget_id AND k.parent_id = p.id
WHERE p.is_parent AND p.amount <> coalesce(k.s, 0)
"""


def repair_ledger_report(spark: SparkSession, base: str) -> DataFrame:
    """Counts of the six repairs; the repaired ledger is written as a new snapshot."""
    repaired, report = R.repair_ledger(
        load(spark, base, "ledger_transactions"), load(spark, base, "accounts"), materialize=cut_lineage
    )
    repaired.write.mode("overwrite").parquet(new_output_path(spark, "repaired_ledger"))
    return report


REPAIR_LEDGER_REPORT_SQL = """
WITH r AS (
  SELECT * REPLACE (coalesce(is_parent, false) AS is_parent, coalesce(is_child, false) AS is_child,
                    coalesce(cleared, false) AS cleared)
  FROM ledger_transactions WHERE NOT coalesce(tombstone, false)
),
acct AS (SELECT budget_id, id, coalesce(offbudget, false) AS off FROM accounts),
flags AS (
  SELECT c.budget_id,
    c.is_child AND c.payee IS NULL AND p.payee IS NOT NULL AS blank_child_payee,
    c.is_child AND p.id IS NOT NULL AND c.cleared <> p.cleared AS child_cleared_mismatch,
    c.is_child AND p.id IS NULL AS orphan_child,
    c.transfer_id IS NOT NULL AND c.category IS NOT NULL AND m.id IS NOT NULL
      AND coalesce(a.off, false) = coalesce(ma.off, false) AS same_side,
    c.is_parent AND c.error IS NOT NULL
      AND coalesce((SELECT sum(k.amount) FROM r k WHERE k.budget_id = c.budget_id
                    AND k.parent_id = c.id AND k.is_child), 0) = c.amount AS stale_error,
    c.is_parent AND c.category IS NOT NULL AS categorized_parent
  FROM r c
  LEFT JOIN r p ON p.budget_id = c.budget_id AND p.id = c.parent_id
  LEFT JOIN r m ON m.budget_id = c.budget_id AND m.id = c.transfer_id
  LEFT JOIN acct a ON a.budget_id = c.budget_id AND a.id = c.account
  LEFT JOIN acct ma ON ma.budget_id = m.budget_id AND ma.id = m.account
)
SELECT budget_id,
  count_if(blank_child_payee)::BIGINT AS blank_child_payee,
  count_if(child_cleared_mismatch)::BIGINT AS child_cleared_mismatch,
  count_if(orphan_child)::BIGINT AS orphan_children,
  count_if(same_side)::BIGINT AS categorized_same_side_transfers,
  count_if(stale_error)::BIGINT AS stale_errors,
  count_if(categorized_parent)::BIGINT AS categorized_parents
FROM flags GROUP BY budget_id
"""


def transfer_check(spark: SparkSession, base: str) -> DataFrame:
    return R.transfer_check(live(spark, base))


TRANSFER_CHECK_SQL = "WITH " + LIVE_LEDGER_CTE + """
SELECT t.budget_id, t.id, t.transfer_id,
  CASE WHEN m.id IS NULL THEN 'missing_mirror'
       WHEN m.transfer_id IS DISTINCT FROM t.id THEN 'not_mutual'
       WHEN m.account = t.account THEN 'same_account'
       WHEN t.amount + m.amount <> 0 THEN 'amount_mismatch' END AS problem
FROM live_ledger t LEFT JOIN live_ledger m ON m.budget_id = t.budget_id AND m.id = t.transfer_id
WHERE t.transfer_id IS NOT NULL AND problem IS NOT NULL
"""


def discover_tags(spark: SparkSession, base: str) -> DataFrame:
    return R.discover_tags(live(spark, base))


# Tags in DuckDB, which has no look-behind: within each white-space-free
# token, the pieces between '#' characters; a piece is a tag when it is not
# empty and the '#' before it is not preceded by another '#'.
NOTE_TAGS_CTE = """,
note_tokens AS (
  SELECT budget_id, id, string_split(tok, '#') AS p
  FROM (SELECT budget_id, id, unnest(regexp_split_to_array(notes, '\\s+')) AS tok
        FROM live_ledger WHERE notes LIKE '%#%')
),
note_tags AS (
  SELECT DISTINCT budget_id, id, unnest([ '#' || x FOR x, i IN p
                                          IF i > 1 AND x <> '' AND (i = 2 OR p[i - 1] <> '') ]) AS tag
  FROM note_tokens
)
"""

DISCOVER_TAGS_SQL = "WITH " + LIVE_LEDGER_CTE + NOTE_TAGS_CTE + """
SELECT budget_id, tag, count(*)::BIGINT AS n_rows FROM note_tags GROUP BY budget_id, tag
"""

SEARCHED_TAGS = ["#trip"]


def rows_with_tags(spark: SparkSession, base: str) -> DataFrame:
    return R.rows_with_tags(live(spark, base), SEARCHED_TAGS)


ROWS_WITH_TAGS_SQL = "WITH " + LIVE_LEDGER_CTE + NOTE_TAGS_CTE + """
SELECT budget_id, id, list_sort(list(tag)) AS tags FROM note_tags
GROUP BY budget_id, id HAVING bool_or(tag = '#trip')
"""


def ledger_bounds(spark: SparkSession, base: str) -> DataFrame:
    return R.ledger_bounds(live(spark, base))


LEDGER_BOUNDS_SQL = "WITH " + LIVE_LEDGER_CTE + """
SELECT budget_id, min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS n_rows
FROM live_ledger WHERE NOT is_child GROUP BY budget_id
"""

# Twelve weeks back from the day before as-of.
COMMON_PAYEES_START = AS_OF - dt.timedelta(days=84)
COMMON_PAYEES_END = AS_OF - dt.timedelta(days=1)


def common_payees(spark: SparkSession, base: str) -> DataFrame:
    return R.common_payees(
        resolved(spark, base), load(spark, base, "payees"), COMMON_PAYEES_START, COMMON_PAYEES_END
    )


COMMON_PAYEES_SQL = "WITH " + RESOLVED_LEDGER_CTE + """,
named AS (
  SELECT budget_id, id, name FROM payees
  WHERE transfer_acct IS NULL AND length(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) > 0
),
counts AS (
  SELECT r.budget_id, r.payee AS payee_id, n.name, count(*) AS n_rows, max(r.date) AS last_date
  FROM resolved_ledger r JOIN named n ON n.budget_id = r.budget_id AND n.id = r.payee
  WHERE r.date BETWEEN DATE '2024-10-09' AND DATE '2024-12-31'
  GROUP BY r.budget_id, r.payee, n.name
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY budget_id ORDER BY n_rows DESC,
    lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')), payee_id) AS rank FROM counts
)
SELECT budget_id, rank::INT AS rank, payee_id, name, n_rows::BIGINT AS n_rows, last_date
FROM ranked WHERE rank <= 10
"""


def orphaned_payees(spark: SparkSession, base: str) -> DataFrame:
    return R.orphaned_payees(load(spark, base, "payees"), resolved(spark, base), load(spark, base, "rules"))


ORPHANED_PAYEES_SQL = "WITH " + RESOLVED_LEDGER_CTE + """,
conds AS (
  SELECT budget_id, c.value AS value
  FROM (SELECT budget_id, unnest(conditions) AS c FROM rules WHERE NOT coalesce(tombstone, false))
  WHERE c.field = 'payee'
)
SELECT p.budget_id, p.id AS payee_id, p.name FROM payees p
WHERE NOT coalesce(p.tombstone, false) AND p.transfer_acct IS NULL
  AND NOT EXISTS (SELECT 1 FROM resolved_ledger r WHERE r.budget_id = p.budget_id AND r.payee = p.id)
  AND NOT EXISTS (SELECT 1 FROM conds c WHERE c.budget_id = p.budget_id
                  AND contains(c.value, '"' || p.id || '"'))
"""


def payee_rule_counts(spark: SparkSession, base: str) -> DataFrame:
    return R.payee_rule_counts(load(spark, base, "rules"), load(spark, base, "payees"))


PAYEE_RULE_COUNTS_SQL = """
WITH refs AS (
  SELECT budget_id, id, c.field AS field, c.value AS value
  FROM (SELECT budget_id, id, unnest(conditions) AS c FROM rules WHERE NOT coalesce(tombstone, false))
  UNION ALL
  SELECT budget_id, id, a.field, a.value
  FROM (SELECT budget_id, id, unnest(actions) AS a FROM rules WHERE NOT coalesce(tombstone, false))
)
SELECT p.budget_id, p.id AS payee_id, count(DISTINCT r.id)::BIGINT AS n_rules
FROM payees p JOIN refs r ON r.budget_id = p.budget_id AND r.field = 'payee'
  AND contains(r.value, '"' || p.id || '"')
GROUP BY p.budget_id, p.id
"""


def payee_directory(spark: SparkSession, base: str) -> DataFrame:
    return R.payee_directory(load(spark, base, "payees"), load(spark, base, "accounts"))


PAYEE_DIRECTORY_SQL = """
SELECT p.budget_id, p.id, CASE WHEN p.transfer_acct IS NOT NULL THEN a.name ELSE p.name END AS name,
  p.transfer_acct IS NOT NULL AS is_transfer, p.transfer_acct
FROM payees p
LEFT JOIN accounts a ON a.budget_id = p.budget_id AND a.id = p.transfer_acct
  AND NOT coalesce(a.tombstone, false)
WHERE NOT coalesce(p.tombstone, false) AND (p.transfer_acct IS NULL OR a.id IS NOT NULL)
"""

SEARCH_TEXT = "market"


def search_transactions(spark: SparkSession, base: str) -> DataFrame:
    return R.search_transactions(
        resolved(spark, base), load(spark, base, "payees"), load(spark, base, "categories"),
        load(spark, base, "accounts"), SEARCH_TEXT,
    )


# DuckDB folding: lower case, the four special letters, then accents stripped.
FOLD_MACRO = """
CREATE OR REPLACE MACRO fold(s) AS strip_accents(replace(replace(replace(replace(lower(s),
  'ł', 'l'), 'ø', 'o'), 'ß', 'ss'), 'œ', 'oe'));
"""

SEARCH_TRANSACTIONS_SQL = FOLD_MACRO + "WITH " + RESOLVED_LEDGER_CTE + """
SELECT r.budget_id, r.id FROM resolved_ledger r
LEFT JOIN payees p ON p.budget_id = r.budget_id AND p.id = r.payee
LEFT JOIN accounts pa ON pa.budget_id = p.budget_id AND pa.id = p.transfer_acct
LEFT JOIN categories c ON c.budget_id = r.budget_id AND c.id = r.category
LEFT JOIN accounts a ON a.budget_id = r.budget_id AND a.id = r.account
WHERE coalesce(contains(fold(p.name), 'market'), false) OR coalesce(contains(fold(pa.name), 'market'), false)
   OR coalesce(contains(fold(c.name), 'market'), false) OR coalesce(contains(fold(a.name), 'market'), false)
   OR coalesce(contains(fold(r.notes), 'market'), false)
"""


def fold_text(spark: SparkSession, base: str) -> DataFrame:
    return R.folded_names(
        load(spark, base, "payees"), load(spark, base, "categories"), load(spark, base, "accounts")
    )


FOLD_TEXT_SQL = FOLD_MACRO + """
SELECT name, fold(name) AS folded FROM (
  SELECT name FROM payees UNION SELECT name FROM categories UNION SELECT name FROM accounts
) WHERE name IS NOT NULL
"""


def uncategorized_rows(spark: SparkSession, base: str) -> DataFrame:
    return R.uncategorized_rows(resolved(spark, base), load(spark, base, "payees"), load(spark, base, "accounts"))


UNCATEGORIZED_ROWS_CTE = DIMENSIONS_CTE + """,
uncategorized AS (
  SELECT r.budget_id, r.id, r.account, r.date, r.amount FROM resolved_ledger r
  WHERE NOT r.is_parent AND r.category IS NULL
    AND EXISTS (SELECT 1 FROM onbudget o WHERE o.budget_id = r.budget_id AND o.account = r.account)
    AND NOT EXISTS (SELECT 1 FROM transfer_payees t JOIN onbudget o2
                      ON o2.budget_id = t.budget_id AND o2.account = t.transfer_acct
                    WHERE t.budget_id = r.budget_id AND t.payee = r.payee)
)
"""

UNCATEGORIZED_ROWS_SQL = "WITH " + RESOLVED_LEDGER_CTE + UNCATEGORIZED_ROWS_CTE + "SELECT * FROM uncategorized"


def scope_balances(spark: SparkSession, base: str) -> DataFrame:
    accounts = load(spark, base, "accounts")
    balances = R.account_balances(live(spark, base), accounts)
    unc = R.uncategorized_rows(resolved(spark, base), load(spark, base, "payees"), accounts)
    return R.scope_balances(balances, accounts, unc)


SCOPE_BALANCES_SQL = "WITH " + RESOLVED_LEDGER_CTE + UNCATEGORIZED_ROWS_CTE + """,
bal AS (
  SELECT budget_id, account, sum(amount) AS balance FROM live_ledger WHERE NOT is_parent
  GROUP BY budget_id, account
),
per AS (
  SELECT a.budget_id,
    sum(CASE WHEN NOT coalesce(a.closed, false) AND NOT coalesce(a.offbudget, false)
        THEN coalesce(b.balance, 0) ELSE 0 END) AS on_budget,
    sum(CASE WHEN NOT coalesce(a.closed, false) AND coalesce(a.offbudget, false)
        THEN coalesce(b.balance, 0) ELSE 0 END) AS off_budget,
    sum(CASE WHEN coalesce(a.closed, false) THEN coalesce(b.balance, 0) ELSE 0 END) AS closed
  FROM accounts a LEFT JOIN bal b ON b.budget_id = a.budget_id AND b.account = a.id
  WHERE NOT coalesce(a.tombstone, false) GROUP BY a.budget_id
),
unc AS (SELECT budget_id, sum(amount) AS s, count(*) AS n FROM uncategorized GROUP BY budget_id)
SELECT p.budget_id, p.on_budget::BIGINT AS on_budget, p.off_budget::BIGINT AS off_budget,
  p.closed::BIGINT AS closed, coalesce(u.s, 0)::BIGINT AS uncategorized_sum,
  coalesce(u.n, 0)::BIGINT AS uncategorized_count
FROM per p LEFT JOIN unc u ON u.budget_id = p.budget_id
"""

# Outflows of about 100 dollars.
APPROX_VALUE_CENTS = 10000


def filter_amount_approx(spark: SparkSession, base: str) -> DataFrame:
    rows = R.filter_amount(live(spark, base), "isapprox", APPROX_VALUE_CENTS, flow="outflow")
    return rows.select("budget_id", "id", "amount")


FILTER_AMOUNT_APPROX_SQL = "WITH " + LIVE_LEDGER_CTE + """
SELECT budget_id, id, amount FROM live_ledger WHERE amount < 0 AND -amount BETWEEN 9250 AND 10750
"""


def flatten_payee_redirects(spark: SparkSession, base: str) -> DataFrame:
    return R.flatten_redirects(load(spark, base, "payees"), "payee").unionByName(
        R.flatten_redirects(load(spark, base, "categories"), "category")
    )


FLATTEN_PAYEE_REDIRECTS_SQL = """
WITH RECURSIVE dims AS (
  SELECT 'payee' AS kind, budget_id, id, target_id FROM payees
  UNION ALL SELECT 'category', budget_id, id, target_id FROM categories
),
walk(kind, budget_id, id, cur, hops, seen, state) AS (
  SELECT kind, budget_id, id, id, 0, [id], 'open' FROM dims
  UNION ALL
  SELECT w.kind, w.budget_id, w.id,
    CASE WHEN d.id IS NULL OR d.target_id IS NULL THEN w.cur
         WHEN d.target_id = w.cur THEN w.cur ELSE d.target_id END,
    CASE WHEN d.id IS NOT NULL AND d.target_id IS NOT NULL AND d.target_id <> w.cur
         THEN w.hops + 1 ELSE w.hops END,
    list_append(w.seen, d.target_id),
    CASE WHEN d.id IS NULL OR d.target_id IS NULL THEN 'null'
         WHEN d.target_id = w.cur THEN 'done'
         WHEN list_contains(w.seen, d.target_id) THEN 'null' ELSE 'open' END
  FROM walk w LEFT JOIN dims d ON d.kind = w.kind AND d.budget_id = w.budget_id AND d.id = w.cur
  WHERE w.state = 'open'
)
SELECT kind, budget_id, id, CASE WHEN state = 'done' THEN cur END AS final_target,
  CASE WHEN state = 'done' THEN hops END::INT AS hops
FROM walk WHERE state <> 'open'
"""


def pair_unlinked_transfers(spark: SparkSession, base: str) -> DataFrame:
    return R.pair_unlinked_transfers(live(spark, base), load(spark, base, "payees"))


PAIR_UNLINKED_TRANSFERS_SQL = "WITH " + LIVE_LEDGER_CTE + """,
c AS (
  SELECT l.*, p.transfer_acct AS other FROM live_ledger l
  JOIN payees p ON p.budget_id = l.budget_id AND p.id = l.payee
  WHERE l.transfer_id IS NULL AND l.amount <> 0 AND p.transfer_acct IS NOT NULL
),
outs AS (
  SELECT budget_id, account AS a, other AS b, date, -amount AS amt, id,
    row_number() OVER (PARTITION BY budget_id, account, other, date, -amount ORDER BY id) AS n
  FROM c WHERE amount < 0
),
ins AS (
  SELECT budget_id, other AS a, account AS b, date, amount AS amt, id,
    row_number() OVER (PARTITION BY budget_id, other, account, date, amount ORDER BY id) AS n
  FROM c WHERE amount > 0
)
SELECT o.budget_id, o.id AS out_id, i.id AS in_id FROM outs o JOIN ins i
  ON i.budget_id = o.budget_id AND i.a = o.a AND i.b = o.b AND i.date = o.date
  AND i.amt = o.amt AND i.n = o.n
"""


def learn_rename_rules(spark: SparkSession, base: str) -> DataFrame:
    return R.learn_rename_rules(resolved(spark, base))


LEARN_RENAME_RULES_SQL = "WITH " + RESOLVED_LEDGER_CTE + """
SELECT budget_id, payee, list_sort(list(DISTINCT n)) AS imported_names FROM (
  SELECT budget_id, payee, regexp_replace(imported_payee, '^\\s+|\\s+$', '', 'g') AS n
  FROM resolved_ledger WHERE payee IS NOT NULL
) WHERE length(n) > 0 GROUP BY budget_id, payee
"""


def write_budget_csv(rows: DataFrame, target: str) -> None:
    """One CSV folder with header lines per budget.

    A budget's rows meet in one task, or in a few when they are many;
    otherwise every task would write a file for every budget.
    """
    rows.hint("rebalance", "budget_id").write.mode("overwrite").partitionBy("budget_id").csv(
        target, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def export_transactions_csv(spark: SparkSession, base: str) -> DataFrame:
    """The ledger with names, written as one CSV folder per budget."""
    out = R.export_rows(
        resolved(spark, base), load(spark, base, "accounts"), load(spark, base, "payees"),
        load(spark, base, "categories"),
    )
    # Computed once: the checkpoint feeds both the CSV files and the result.
    out = cut_lineage(out)
    write_budget_csv(out, new_output_path(spark, "transactions_csv"))
    return out


EXPORT_TRANSACTIONS_CSV_SQL = "WITH " + RESOLVED_LEDGER_CTE + """,
kids AS (
  SELECT budget_id, id, parent_id,
    row_number() OVER (PARTITION BY budget_id, parent_id
      ORDER BY date DESC, starting_balance_flag, sort_order DESC NULLS LAST, id) AS i,
    count(*) OVER (PARTITION BY budget_id, parent_id) AS n
  FROM resolved_ledger WHERE is_child
),
nkids AS (SELECT budget_id, parent_id, count(*) AS n FROM resolved_ledger WHERE is_child
          GROUP BY budget_id, parent_id)
SELECT r.budget_id, r.id, a.name AS account_name, r.date,
  CASE WHEN p.transfer_acct IS NOT NULL THEN pa.name ELSE p.name END AS payee_name,
  CASE WHEN r.is_parent THEN '(SPLIT INTO ' || coalesce(nk.n, 0) || ') ' || coalesce(r.notes, '')
       WHEN r.is_child THEN '(SPLIT ' || k.i || ' OF ' || k.n || ') ' || coalesce(r.notes, '')
       ELSE r.notes END AS notes,
  c.group_name || ': ' || c.name AS category_name,
  CASE WHEN r.is_parent THEN 0 ELSE r.amount / 100 END::DECIMAL(20, 2) AS amount,
  CASE WHEN r.is_parent THEN r.amount / 100 ELSE 0 END::DECIMAL(20, 2) AS split_amount,
  CASE WHEN r.reconciled THEN 'Reconciled' WHEN r.cleared THEN 'Cleared' ELSE 'Not cleared' END AS status
FROM resolved_ledger r
LEFT JOIN accounts a ON a.budget_id = r.budget_id AND a.id = r.account
LEFT JOIN payees p ON p.budget_id = r.budget_id AND p.id = r.payee
LEFT JOIN accounts pa ON pa.budget_id = p.budget_id AND pa.id = p.transfer_acct
LEFT JOIN categories c ON c.budget_id = r.budget_id AND c.id = r.category
LEFT JOIN kids k ON k.budget_id = r.budget_id AND k.id = r.id
LEFT JOIN nkids nk ON nk.budget_id = r.budget_id AND nk.parent_id = r.id
"""
