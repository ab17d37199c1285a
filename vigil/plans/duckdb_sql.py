"""Reference SQL for DuckDB that states what the feed jobs return.

The jobs run on Spark; this SQL restates their meaning in another engine
so tests can compare the two over the same Parquet tables (registered as
views under their table names). DuckDB's JSON functions return the first
of repeated keys, so fields are looked up as the last match among all
top-level keys. Fractions are printed by DuckDB, which agrees with the
Spark text form between 10^-3 and 10^7.
"""

from __future__ import annotations

from vigil.operators.rules import FeedRule

# Decoded feed: one row per log_feed row with its reject reason and, for events, event time.
DECODED_FEED_CTE = r"""
feed_json AS (
  SELECT topic, kafka_partition, msg_offset, msg_key, msg_value,
         timezone('UTC', broker_time) AS broker_time,
         CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j
  FROM log_feed),
feed_kv AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT'
                 THEN list_zip(json_keys(j), json_extract(j, '$.*')) END AS kv
  FROM feed_json),
decoded AS (
  SELECT *,
    CASE WHEN j IS NULL THEN 'malformed_json'
         WHEN json_type(j) <> 'OBJECT' THEN 'not_an_object'
         WHEN NOT list_contains(json_keys(j), '@timestamp') THEN 'missing_timestamp' END AS reason
  FROM feed_kv),
events AS (
  SELECT *,
    coalesce(
      CASE WHEN json_type(list_filter(kv, lambda x: x[1] = '@timestamp')[-1][2]) = 'VARCHAR'
            AND regexp_full_match(list_filter(kv, lambda x: x[1] = '@timestamp')[-1][2] ->> '$',
                                  '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
           THEN try_strptime(list_filter(kv, lambda x: x[1] = '@timestamp')[-1][2] ->> '$',
                             '%Y-%m-%dT%H:%M:%S.%gZ') END,
      TIMESTAMP '1970-01-01 00:00:00') AS event_time
  FROM decoded WHERE reason IS NULL)
"""


def field_sql(name: str) -> str:
    """The JSON value of a top-level key (last one wins), NULL when absent."""
    return f"list_filter(kv, lambda x: x[1] = '{name}')[-1][2]"


def text_sql(name: str) -> str:
    """The text form of a top-level field."""
    v = field_sql(name)
    return (f"CASE json_type({v}) WHEN 'VARCHAR' THEN {v} ->> '$' WHEN 'NULL' THEN 'null' "
            f"WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN '' WHEN 'DOUBLE' THEN ({v}::DOUBLE)::VARCHAR "
            f"ELSE {v}::VARCHAR END")


def key_sql(name: str) -> str:
    """The grouping key of a top-level field: compact JSON."""
    v = field_sql(name)
    return f"CASE WHEN json_type({v}) = 'DOUBLE' THEN ({v}::DOUBLE)::VARCHAR ELSE {v}::VARCHAR END"


def _quote(s: str | None) -> str:
    return "NULL" if s is None else "'" + s.replace("'", "''") + "'"


def rule_alerts_sql(rule: FeedRule) -> str:
    """Alerts of one rule over the decoded feed, as the replay jobs return them."""
    size = rule.window.size_s * 1_000_000
    slide = rule.window.slide * 1_000_000
    copies = max(1, -(-rule.window.size_s // rule.window.slide))
    values = ", ".join(_quote(v) for v in rule.filter_values) or "NULL"
    cond = f"{text_sql(rule.filter_field)} IN ({values})"
    if rule.topic is not None:
        cond += f" AND topic = {_quote(rule.topic)}"
    key = key_sql(rule.key_field) if rule.key_field else "NULL"
    if rule.key_field:
        cond += f" AND {field_sql(rule.key_field)} IS NOT NULL"
    lead = "key, " if rule.key_field else ""
    order = "event_time, uuid ASC NULLS FIRST"
    return f"""
WITH {DECODED_FEED_CTE},
matched AS (
  SELECT {key} AS key, event_time, epoch_us(event_time) AS t, {text_sql('uuid')} AS uuid
  FROM events WHERE {cond}),
windowed AS (
  SELECT key, event_time, uuid, (t // {slide} - i) * {slide} AS ws
  FROM matched, range({copies}) r(i)
  WHERE (t // {slide} - i) * {slide} + {size} > t)
SELECT {lead}make_timestamp(ws) AS window_start, make_timestamp(ws + {size}) AS window_end,
       count(*) AS event_count,
       list(uuid ORDER BY {order}) AS uuids,
       {_quote(rule.name)} AS name, {_quote(rule.short_desc)} AS shortDesc, {_quote(rule.desc)} AS "desc",
       'uuid: ("' || array_to_string(list(coalesce(uuid, 'null') ORDER BY {order}), '" OR "') || '")' AS esQuery
FROM windowed
GROUP BY key, ws
HAVING count(*) > {rule.threshold}
"""
