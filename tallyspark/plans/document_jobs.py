"""Jobs over documents as they came from banks and other apps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.plans.common import load
from tallyspark.session import cut_lineage, write_table
from tallyspark.sources import export_schedules as X
from tallyspark.sources import feed_profiles as P


def apply_bank_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Importable rows from downloaded bank feeds, each bank read by its profile."""
    return P.apply_bank_profiles(load(spark, base, "received_documents"))


APPLY_BANK_PROFILES_SQL = r"""
WITH p AS (SELECT id, content::JSON AS j FROM received_documents WHERE kind = 'profile'),
lists AS (
  SELECT id, origin, budget_id, account, b, (content::JSON -> 'transactions' -> CASE WHEN b THEN 'booked' ELSE 'pending' END)::JSON[] AS items
  FROM received_documents, (VALUES (true), (false)) AS v(b) WHERE kind = 'feed'
),
t AS (
  SELECT l.id AS feed_id, l.b AS booked, l.budget_id, l.account, p.j AS p, unnest(l.items) AS t, unnest(range(1, len(l.items) + 1)) AS position
  FROM lists l LEFT JOIN p ON p.id = l.origin
),
f AS (
  SELECT *, nullif(t ->> 'remittanceInformationUnstructured', '') AS txt, (t -> 'transactionAmount' ->> 'amount')::DECIMAL(18,2) AS sent,
    nullif(t ->> 'debtorName', '') AS debtor, nullif(t ->> 'creditorName', '') AS creditor,
    nullif(json_extract_string(t, '$.' || coalesce(p ->> 'id_field', 'transactionId')), '') AS bank_id,
    coalesce((p ->> 'date_fields')::JSON::VARCHAR[], ['bookingDate', 'bookingDateTime', 'valueDate', 'valueDateTime']) AS dates,
    coalesce((p ->> 'notes_fields')::JSON::VARCHAR[], ['remittanceInformationUnstructured']) AS texts
  FROM t
),
g AS (
  SELECT *, list_filter([nullif(json_extract_string(t, '$.' || x), '') FOR x IN dates], lambda x: x IS NOT NULL)[1] AS d,
    list_filter([nullif(json_extract_string(t, '$.' || x), '') FOR x IN texts], lambda x: x IS NOT NULL)[1] AS notes
  FROM f
)
SELECT feed_id, booked, position::INT AS position, budget_id, account, substr(d, 1, 10)::DATE AS date,
  (CASE WHEN p ->> 'flip_sign' = 'true' THEN -sent ELSE sent END * 100)::BIGINT AS amount,
  lower(trim(coalesce(CASE WHEN sent >= 0 THEN debtor ELSE creditor END, nullif(regexp_extract(txt, p ->> 'payee_pattern', 1), ''),
    CASE WHEN sent >= 0 THEN creditor ELSE debtor END, txt, nullif(t ->> 'additionalInformation', '')))) AS payee_key,
  notes, CASE WHEN p ->> 'id_pattern' IS NULL OR regexp_matches(bank_id, p ->> 'id_pattern') THEN bank_id END AS imported_id
FROM g WHERE d IS NOT NULL AND (booked OR coalesce(p ->> 'skip_pending', 'false') <> 'true')
"""


def import_export_schedules(spark: SparkSession, base: str) -> DataFrame:
    """Schedules from another app's exports; writes a rule for each, with its category, notes and split legs."""
    schedules = cut_lineage(X.export_schedules(load(spark, base, "received_documents")))
    write_table(X.schedule_rules(schedules), "rules")
    return schedules.drop("memo", "legs")
