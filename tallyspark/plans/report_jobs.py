"""Report jobs: spending by category, net worth, cash flow, pace, age of money."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import reports as P
from tallyspark.operators.ledger import live_expense_categories, on_budget_accounts
from tallyspark.plans.common import DIMENSIONS_CTE, LIVE_LEDGER_CTE, RESOLVED_LEDGER_CTE, live, load, resolved

HISTORY_START = dt.date(2021, 1, 1)
HISTORY_END = dt.date(2024, 12, 1)
YEAR_START = dt.date(2024, 1, 1)
YEAR_END = dt.date(2024, 12, 31)


def category_spending_report(spark: SparkSession, base: str) -> DataFrame:
    return P.category_spending(
        resolved(spark, base), load(spark, base, "payees"), load(spark, base, "accounts"),
        HISTORY_START, dt.date(2024, 12, 31),
    )


CATEGORY_SPENDING_REPORT_SQL = "WITH " + RESOLVED_LEDGER_CTE + DIMENSIONS_CTE + """,
b AS (
  SELECT r.budget_id, r.amount, date_trunc('month', r.date)::DATE AS month,
    CASE WHEN EXISTS (SELECT 1 FROM accounts a WHERE a.budget_id = r.budget_id AND a.id = r.account
                      AND coalesce(a.offbudget, false)) THEN 'off_budget'
         WHEN EXISTS (SELECT 1 FROM transfer_payees t JOIN onbudget o ON o.budget_id = t.budget_id
                      AND o.account = t.transfer_acct WHERE t.budget_id = r.budget_id AND t.payee = r.payee)
           THEN 'transfer'
         WHEN r.category IS NULL THEN 'uncategorized' ELSE r.category END AS bucket
  FROM resolved_ledger r
  WHERE NOT r.is_parent AND r.date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
)
SELECT budget_id, bucket, month,
  sum(CASE WHEN amount > 0 THEN amount ELSE 0 END)::BIGINT AS deposits,
  sum(CASE WHEN amount < 0 THEN amount ELSE 0 END)::BIGINT AS payments,
  sum(amount)::BIGINT AS net, count(*)::BIGINT AS n_rows
FROM b GROUP BY ALL
"""

def spending_breakdown(spark: SparkSession, base: str) -> DataFrame:
    end = dt.date(2024, 12, 31)
    rows = P.bucketed_rows(
        resolved(spark, base), load(spark, base, "payees"), load(spark, base, "accounts"), HISTORY_START, end
    )
    months = load(spark, base, "budget_months").where(F.col("month").between(F.lit(HISTORY_START), F.lit(end)))
    return P.spending_breakdown(rows, months, load(spark, base, "categories"))


SPENDING_BREAKDOWN_SQL = CATEGORY_SPENDING_REPORT_SQL.split("SELECT budget_id, bucket, month,")[0].replace(
    "SELECT r.budget_id, r.amount,", "SELECT r.budget_id, r.amount, r.category, r.payee, r.account,"
) + """,
f AS (
  SELECT b.budget_id, b.month, b.amount, 0 AS plan, 1 AS n, b.category, b.payee, b.account
  FROM b WHERE bucket NOT IN ('off_budget', 'transfer')
  UNION ALL
  SELECT budget_id, month, 0, amount, 0, category, NULL, NULL FROM budget_months m
  WHERE month BETWEEN DATE '2021-01-01' AND DATE '2024-12-31' AND EXISTS (
    SELECT 1 FROM expense_categories e WHERE e.budget_id = m.budget_id AND e.category = m.category)
),
g AS (SELECT f.*, c.group_id FROM f LEFT JOIN categories c ON c.budget_id = f.budget_id AND c.id = f.category),
d AS (
  SELECT budget_id, month, amount, plan, n, 'total' AS dimension, NULL::VARCHAR AS item FROM g
  UNION ALL SELECT budget_id, month, amount, plan, n, 'group', group_id FROM g
  UNION ALL SELECT budget_id, month, amount, plan, n, 'category', category FROM g
  UNION ALL SELECT budget_id, month, amount, NULL, n, 'payee', payee FROM g WHERE n = 1
  UNION ALL SELECT budget_id, month, amount, NULL, n, 'account', account FROM g WHERE n = 1
)
SELECT budget_id, month, dimension, item, sum(greatest(amount, 0))::BIGINT AS deposits,
  sum(least(amount, 0))::BIGINT AS payments, sum(amount)::BIGINT AS net, sum(n)::BIGINT AS n_rows,
  CASE WHEN dimension NOT IN ('payee', 'account') THEN coalesce(sum(plan), 0) END::BIGINT AS budgeted
FROM d GROUP BY budget_id, month, dimension, item HAVING sum(n) > 0 OR coalesce(sum(plan), 0) <> 0
"""


# Reference SQL: months 2021-01 to 2024-12.
HISTORY_MONTHS_CTE = """,
hist_months AS (
  SELECT unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH))::DATE AS month
)
"""


def net_worth(spark: SparkSession, base: str) -> DataFrame:
    return P.net_worth(live(spark, base), HISTORY_START, HISTORY_END)


NET_WORTH_SQL = "WITH " + LIVE_LEDGER_CTE + HISTORY_MONTHS_CTE + """,
rows AS (SELECT budget_id, account, date, amount FROM live_ledger WHERE NOT is_parent),
accts AS (SELECT DISTINCT budget_id, account FROM rows),
bal AS (
  SELECT a.budget_id, a.account, m.month,
    (SELECT coalesce(sum(r.amount), 0) FROM rows r WHERE r.budget_id = a.budget_id AND r.account = a.account
       AND r.date <= last_day(m.month)) AS balance
  FROM accts a CROSS JOIN hist_months m
),
per AS (
  SELECT budget_id, month, sum(CASE WHEN balance > 0 THEN balance ELSE 0 END) AS assets,
    sum(CASE WHEN balance < 0 THEN balance ELSE 0 END) AS debt
  FROM bal GROUP BY ALL
),
opening AS (
  SELECT b.budget_id, (SELECT coalesce(sum(amount), 0) FROM rows r WHERE r.budget_id = b.budget_id
                       AND r.date < DATE '2021-01-01') AS o
  FROM (SELECT DISTINCT budget_id FROM rows) b
)
SELECT p.budget_id, p.month, p.assets::BIGINT AS assets, p.debt::BIGINT AS debt,
  (p.assets + p.debt)::BIGINT AS total,
  (p.assets + p.debt - coalesce(lag(p.assets + p.debt) OVER (PARTITION BY p.budget_id ORDER BY p.month), o.o))::BIGINT
    AS change
FROM per p JOIN opening o ON o.budget_id = p.budget_id
"""

BALANCE_HISTORY_START = dt.date(2023, 12, 1)


def balance_history(spark: SparkSession, base: str) -> DataFrame:
    return P.balance_history(live(spark, base), load(spark, base, "accounts"), BALANCE_HISTORY_START, HISTORY_END)


BALANCE_HISTORY_SQL = "WITH " + LIVE_LEDGER_CTE + """,
months AS (SELECT unnest(generate_series(TIMESTAMP '2023-12-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH))::DATE AS month),
bal AS (
  SELECT a.budget_id, a.id AS account, m.month,
    (SELECT coalesce(sum(r.amount), 0) FROM live_ledger r WHERE NOT r.is_parent AND r.budget_id = a.budget_id
       AND r.account = a.id AND r.date <= last_day(m.month))::BIGINT AS balance
  FROM (SELECT DISTINCT budget_id, id FROM accounts WHERE NOT coalesce(tombstone, false)) a CROSS JOIN months m
),
ends AS (
  SELECT budget_id, account, max(CASE WHEN month = DATE '2023-12-01' THEN balance END) AS f,
    max(CASE WHEN month = DATE '2024-12-01' THEN balance END) AS l
  FROM bal GROUP BY ALL
)
SELECT b.budget_id, b.account, b.month, b.balance,
  CASE WHEN e.f = 0 THEN 0.0 ELSE 100.0 * (e.l - e.f) / abs(e.f) END AS pct_change
FROM bal b JOIN ends e USING (budget_id, account)
"""


def _cash_rows(spark: SparkSession, base: str) -> DataFrame:
    return P.cash_flow_rows(live(spark, base), load(spark, base, "payees"), load(spark, base, "accounts"))


def cash_flow(spark: SparkSession, base: str) -> DataFrame:
    return P.cash_flow(_cash_rows(spark, base), HISTORY_START, HISTORY_END)


CASH_ROWS_CTE = DIMENSIONS_CTE + """,
cash_rows AS (
  SELECT l.budget_id, l.id, l.date, l.amount,
    EXISTS (SELECT 1 FROM transfer_payees t WHERE t.budget_id = l.budget_id AND t.payee = l.payee) AS is_transfer
  FROM live_ledger l
  WHERE NOT l.is_parent
    AND EXISTS (SELECT 1 FROM onbudget o WHERE o.budget_id = l.budget_id AND o.account = l.account)
)
"""

CASH_FLOW_CTE = LIVE_LEDGER_CTE + CASH_ROWS_CTE + HISTORY_MONTHS_CTE + """,
cash_flow AS (
  SELECT b.budget_id, m.month,
    coalesce(sum(CASE WHEN NOT r.is_transfer AND r.amount > 0 THEN r.amount END), 0)::BIGINT AS income,
    coalesce(sum(CASE WHEN NOT r.is_transfer AND r.amount < 0 THEN r.amount END), 0)::BIGINT AS expense,
    coalesce(sum(CASE WHEN r.is_transfer THEN r.amount END), 0)::BIGINT AS transfers,
    (SELECT coalesce(sum(x.amount), 0) FROM cash_rows x WHERE x.budget_id = b.budget_id
       AND x.date <= last_day(m.month))::BIGINT AS balance
  FROM (SELECT DISTINCT budget_id FROM cash_rows) b CROSS JOIN hist_months m
  LEFT JOIN cash_rows r ON r.budget_id = b.budget_id AND date_trunc('month', r.date) = m.month
  GROUP BY b.budget_id, m.month
)
"""

CASH_FLOW_SQL = "WITH " + CASH_FLOW_CTE + "SELECT * FROM cash_flow"


def calendar_activity(spark: SparkSession, base: str) -> DataFrame:
    return P.calendar_activity(_cash_rows(spark, base), YEAR_START, YEAR_END)


CALENDAR_ACTIVITY_SQL = "WITH " + LIVE_LEDGER_CTE + CASH_ROWS_CTE + """,
d AS (
  SELECT budget_id, date, sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS income,
    sum(CASE WHEN amount < 0 THEN amount ELSE 0 END) AS expense
  FROM cash_rows WHERE NOT is_transfer AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY ALL
),
m AS (SELECT *, sum(income) OVER w AS mi, sum(expense) OVER w AS me FROM d
      WINDOW w AS (PARTITION BY budget_id, date_trunc('month', date)))
SELECT budget_id, date, income::BIGINT AS income, expense::BIGINT AS expense,
  CASE WHEN mi = 0 THEN 0.0 ELSE 100.0 * income / mi END AS income_pct,
  CASE WHEN me = 0 THEN 0.0 ELSE 100.0 * expense / me END AS expense_pct
FROM m
"""


def _spend_rows(spark: SparkSession, base: str) -> DataFrame:
    """Resolved non-parent rows of live expense categories in on-budget accounts."""
    cats = live_expense_categories(load(spark, base, "categories")).select("budget_id", F.col("id").alias("category"))
    return (
        resolved(spark, base)
        .where(~F.col("is_parent") & F.col("category").isNotNull())
        .join(on_budget_accounts(load(spark, base, "accounts")), ["budget_id", "account"], "left_semi")
        .join(cats, ["budget_id", "category"], "left_semi")
    )


SPEND_ROWS_CTE = DIMENSIONS_CTE + """,
spend_rows AS (
  SELECT r.* FROM resolved_ledger r
  WHERE NOT r.is_parent AND r.category IS NOT NULL
    AND EXISTS (SELECT 1 FROM onbudget o WHERE o.budget_id = r.budget_id AND o.account = r.account)
    AND EXISTS (SELECT 1 FROM expense_categories e WHERE e.budget_id = r.budget_id AND e.category = r.category)
)
"""


def spending_pace(spark: SparkSession, base: str) -> DataFrame:
    spend = _spend_rows(spark, base).select("budget_id", "date", (-F.col("amount")).alias("spend"))
    return P.spending_pace(spend, dt.date(2024, 12, 1), dt.date(2024, 11, 1), 3)


SPENDING_PACE_SQL = "WITH " + RESOLVED_LEDGER_CTE + SPEND_ROWS_CTE + """,
days AS (SELECT unnest(range(1, 29)) AS day),
cum AS (
  SELECT b.budget_id, d.day, m.month,
    (SELECT coalesce(-sum(s.amount), 0) FROM spend_rows s WHERE s.budget_id = b.budget_id
       AND date_trunc('month', s.date) = m.month AND least(day(s.date), 28) <= d.day) AS c
  FROM (SELECT DISTINCT budget_id FROM spend_rows) b CROSS JOIN days d
  CROSS JOIN (SELECT unnest([DATE '2024-09-01', DATE '2024-10-01', DATE '2024-11-01', DATE '2024-12-01']) AS month) m
)
SELECT budget_id, day::INT AS day,
  sum(CASE WHEN month = DATE '2024-12-01' THEN c ELSE 0 END)::BIGINT AS this_month,
  sum(CASE WHEN month = DATE '2024-11-01' THEN c ELSE 0 END)::BIGINT AS last_month,
  sum(CASE WHEN month < DATE '2024-12-01' THEN c ELSE 0 END) / 3.0 AS avg_3
FROM cum GROUP BY budget_id, day
"""


def summary_metric(spark: SparkSession, base: str) -> DataFrame:
    return P.summary_metric(_spend_rows(spark, base), YEAR_START, YEAR_END)


SUMMARY_METRIC_SQL = "WITH " + RESOLVED_LEDGER_CTE + SPEND_ROWS_CTE + """
SELECT budget_id, sum(amount)::BIGINT AS total, sum(amount) / count(*) AS per_transaction,
  sum(amount) / 12.0 AS per_month, sum(amount) / (366 / 365.25) AS per_year
FROM spend_rows WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY budget_id
"""


def _age_rows(spark: SparkSession, base: str) -> DataFrame:
    rows = _cash_rows(spark, base)
    return rows.where(~F.col("is_transfer")).select("budget_id", "id", "date", "amount")


def age_of_money(spark: SparkSession, base: str) -> DataFrame:
    return P.age_of_money(_age_rows(spark, base))


AGE_CTE = LIVE_LEDGER_CTE + CASH_ROWS_CTE + """,
inc AS (
  SELECT budget_id, date, sum(amount) OVER (PARTITION BY budget_id ORDER BY date, id) AS hi, amount
  FROM cash_rows WHERE NOT is_transfer AND amount > 0
),
tot AS (SELECT budget_id, sum(amount) AS t FROM inc GROUP BY budget_id),
exp AS (
  SELECT budget_id, id, date, -amount AS a,
    sum(-amount) OVER (PARTITION BY budget_id ORDER BY date, id) AS e
  FROM cash_rows WHERE NOT is_transfer AND amount < 0
),
ages AS (
  SELECT x.budget_id, x.id, x.date, greatest(0, x.date - i.date)::INT AS age_days
  FROM exp x JOIN tot t ON t.budget_id = x.budget_id
  JOIN inc i ON i.budget_id = x.budget_id AND i.hi - i.amount < least(x.e, t.t) AND least(x.e, t.t) <= i.hi
  WHERE x.e - x.a < t.t
)
"""

AGE_OF_MONEY_SQL = "WITH " + AGE_CTE + "SELECT * FROM ages"


def age_of_money_trend(spark: SparkSession, base: str) -> DataFrame:
    return P.age_of_money_trend(P.age_of_money(_age_rows(spark, base)), YEAR_END)


AGE_OF_MONEY_TREND_SQL = "WITH " + AGE_CTE + """,
months AS (
  SELECT budget_id, unnest(generate_series(date_trunc('month', min(date)), TIMESTAMP '2024-12-01',
                                           INTERVAL 1 MONTH))::DATE AS month
  FROM ages GROUP BY budget_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY budget_id ORDER BY date, id) AS n FROM ages),
at_month AS (
  SELECT m.budget_id, m.month,
    (SELECT max(n) FROM ranked r WHERE r.budget_id = m.budget_id AND r.date <= last_day(m.month)) AS upto
  FROM months m
),
val AS (
  SELECT a.budget_id, a.month,
    floor((SELECT avg(age_days) FROM ranked r WHERE r.budget_id = a.budget_id AND r.n > a.upto - 10
           AND r.n <= a.upto) + 0.5)::INT AS age
  FROM at_month a
)
SELECT budget_id, month, age,
  CASE WHEN lag(age) OVER w IS NULL THEN 'flat' WHEN age - lag(age) OVER w > 2 THEN 'up'
       WHEN lag(age) OVER w - age > 2 THEN 'down' ELSE 'flat' END AS trend
FROM val WINDOW w AS (PARTITION BY budget_id ORDER BY month)
"""


def crossover_projection(spark: SparkSession, base: str) -> DataFrame:
    nw = P.net_worth(live(spark, base), HISTORY_START, HISTORY_END)
    balances = nw.where(F.col("month") == F.lit(HISTORY_END)).select("budget_id", F.col("total").cast("double").alias("balance0"))
    cf = P.cash_flow(_cash_rows(spark, base), HISTORY_START, HISTORY_END).where(F.year("month") == 2024)
    flows = cf.groupBy("budget_id").agg(
        F.avg(F.col("income") + F.col("expense")).alias("contribution"),
        (-F.avg("expense")).alias("expenses"),
    )
    return P.crossover(balances, flows)


CROSSOVER_PROJECTION_SQL = "WITH RECURSIVE " + CASH_FLOW_CTE + """,
rows AS (SELECT budget_id, account, date, amount FROM live_ledger WHERE NOT is_parent),
b0 AS (SELECT budget_id, sum(amount)::DOUBLE AS balance0 FROM rows WHERE date <= DATE '2024-12-31' GROUP BY budget_id),
fl AS (
  SELECT budget_id, avg(income + expense) AS c, -avg(expense) AS e FROM cash_flow
  WHERE year(month) = 2024 GROUP BY budget_id
),
p AS (
  SELECT b0.budget_id, b0.balance0, coalesce(fl.c, 0.0) AS c, coalesce(fl.e, 0.0) AS e
  FROM (SELECT DISTINCT budget_id FROM rows) b LEFT JOIN b0 USING (budget_id) LEFT JOIN fl USING (budget_id)
),
sim(budget_id, k, bal, c, e) AS (
  SELECT budget_id, 0, coalesce(balance0, 0.0), c, e FROM p
  UNION ALL
  SELECT budget_id, k + 1, (bal + c) * pow(1.05, 1.0 / 12), c, e FROM sim WHERE k < 600
)
SELECT budget_id, min(CASE WHEN bal * 0.04 / 12 >= e THEN k END)::INT AS months,
  any_value(e) * 12 / 0.04 AS target_balance
FROM sim GROUP BY budget_id
"""
