"""Reference SQL (DuckDB dialect) stating what the table queries return.

Each constant is a self-contained statement over the tables registered as
views under their own names (``raw_events``, ``batches``, ``export_lines``,
``stored_events``, ``query_requests``).  They restate the rules independently
of the Spark code, so tests can compare the two on real tables.  Timestamps are
naive UTC ``TIMESTAMP`` values.
"""

from __future__ import annotations

_REQUIRED = (
    "['event_id', 'entity_id', 'source', 'event_type', 'country', "
    "'impressions', 'clicks', 'cost', 'event_timestamp']"
)
_TOKENS = (
    "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', "
    "'<NA>', '#N/A', '#NA')"
)
_NUMBER = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
_ISO = r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?"
_YEAR_FIRST = r"\d{4}/\d{2}/\d{2}( \d{2}:\d{2}(:[0-5]\d)?)?"
_YEAR_LAST = r"\d{2}/\d{2}/\d{4}( \d{2}:\d{2}(:[0-5]\d)?)?"
_FIELDS = (
    "event_id, entity_id, source, event_type, country, impressions, clicks, cost, "
    "event_timestamp, tracking_url"
)


def _nt(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _num_text(c: str) -> str:
    return f"CASE WHEN regexp_full_match({_nt(c)}, '{_NUMBER}') THEN {_strip(c)} END"


def _count(t: str) -> str:
    dbl = f"TRY_CAST({t} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?\\d+') THEN TRY_CAST({t} AS BIGINT) "
        f"WHEN {dbl} = floor({dbl}) AND abs({dbl}) < 9.2e18 THEN CAST({dbl} AS BIGINT) END"
    )


def _accepted(stored_as: str) -> str:
    names = "list_transform(b.header, lambda h, i: CASE WHEN i = 1 THEN ltrim(h, chr(65279)) ELSE h END)"
    return f"""accepted AS (
  SELECT b.batch_id, b.received_at FROM batches b
  WHERE b.stored_as = '{stored_as}'
    AND len(list_filter({_REQUIRED}, lambda c: NOT coalesce(list_contains({names}, c), false))) = 0
)"""


# Distinct landed lines of accepted 'fields' files, in the landed-line shape.
_FIELD_LINES = (
    _accepted("fields")
    + f""",
lines AS (
  SELECT DISTINCT ON (e.batch_id, e.line_no) e.batch_id, e.line_no, a.received_at, {', '.join('e.' + f.strip() for f in _FIELDS.split(','))},
         false AS malformed, CAST(NULL AS VARCHAR) AS line
  FROM raw_events e JOIN accepted a USING (batch_id)
)"""
)

# Data lines of accepted 'lines' files parsed by each file's header line.
_TEXT_LINES = f"""heads AS (
  SELECT batch_id, list_transform(regexp_extract_all(',' || ltrim(regexp_replace(line, '\\r$', ''), chr(65279)),
           ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                          THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS names
  FROM export_lines WHERE line_no = 0
),
accepted AS (
  SELECT h.batch_id, h.names, b.received_at FROM heads h JOIN batches b USING (batch_id)
  WHERE b.stored_as = 'lines'
    AND len(list_filter({_REQUIRED}, lambda c: NOT coalesce(list_contains(h.names, c), false))) = 0
),
split AS (
  SELECT x.batch_id, x.line_no, a.received_at, a.names, regexp_replace(x.line, '\\r$', '') AS line,
         list_transform(regexp_extract_all(',' || regexp_replace(x.line, '\\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                          THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
  FROM export_lines x JOIN accepted a USING (batch_id)
  WHERE x.line_no > 0 AND NOT regexp_full_match(regexp_replace(x.line, '\\r$', ''), '\\s*')
),
lines AS (
  SELECT batch_id, line_no, received_at,
    {', '.join(f"CASE WHEN list_position(names, '{f.strip()}') > 0 THEN fields[list_position(names, '{f.strip()}')] END AS {f.strip()}" for f in _FIELDS.split(','))},
    len(fields) <> len(names) AS malformed, line
  FROM split
)"""

# Tagged lines: typed values, event time and the joined rejection reason.
_TAGGED = f"""texts AS (
  SELECT *, {_num_text('impressions')} AS imp_t, {_num_text('clicks')} AS clk_t,
         {_num_text('cost')} AS cost_t, {_strip(_nt('event_timestamp'))} AS ts_s
  FROM lines
),
parts AS (
  SELECT *,
    {_count('imp_t')} AS impressions_value,
    {_count('clk_t')} AS clicks_value,
    CASE WHEN isfinite(TRY_CAST(cost_t AS DOUBLE)) THEN TRY_CAST(cost_t AS DOUBLE) END AS cost_value,
    coalesce(TRY_CAST(clk_t AS DOUBLE) > TRY_CAST(imp_t AS DOUBLE), false) AS clicks_over,
    CASE WHEN regexp_full_match(ts_s, '{_ISO}') THEN 1
         WHEN regexp_full_match(ts_s, '{_YEAR_FIRST}') THEN 2
         WHEN regexp_full_match(ts_s, '{_YEAR_LAST}') THEN 3 END AS form
  FROM texts
),
clock AS (
  SELECT *,
    CASE WHEN form = 3 THEN substr(ts_s, 7, 4) ELSE substr(ts_s, 1, 4) END AS y,
    CASE WHEN form = 3 THEN (CASE WHEN CAST(substr(ts_s, 1, 2) AS INT) > 12 THEN substr(ts_s, 4, 2) ELSE substr(ts_s, 1, 2) END)
         ELSE substr(ts_s, 6, 2) END AS mo,
    CASE WHEN form = 3 THEN (CASE WHEN CAST(substr(ts_s, 1, 2) AS INT) > 12 THEN substr(ts_s, 1, 2) ELSE substr(ts_s, 4, 2) END)
         ELSE substr(ts_s, 9, 2) END AS dy,
    CASE WHEN length(ts_s) > 10 THEN substr(ts_s, 12, 2) ELSE '00' END AS hh,
    CASE WHEN length(ts_s) > 10 THEN substr(ts_s, 15, 2) ELSE '00' END AS mi,
    coalesce(nullif(regexp_extract(substr(ts_s, 17), '^:(\\d{{2}}(\\.\\d{{1,6}})?)', 1), ''), '00') AS ss,
    CASE WHEN form = 1 THEN regexp_extract(substr(ts_s, 17), '[+-]\\d{{2}}:\\d{{2}}$', 0) ELSE '' END AS zone
  FROM parts
),
timed AS (
  SELECT *,
    CASE WHEN form IS NOT NULL
          AND (zone = '' OR (CAST(substr(zone, 2, 2) AS INT) <= 18 AND CAST(substr(zone, 5, 2) AS INT) < 60))
         THEN TRY_CAST(y || '-' || mo || '-' || dy || ' ' || hh || ':' || mi || ':' || ss AS TIMESTAMP)
              - to_minutes(CASE WHEN zone = '' THEN 0
                                ELSE (CASE WHEN starts_with(zone, '-') THEN -1 ELSE 1 END)
                                     * (CAST(substr(zone, 2, 2) AS BIGINT) * 60 + CAST(substr(zone, 5, 2) AS BIGINT)) END)
    END AS event_time
  FROM clock
),
tagged AS (
  SELECT *, concat_ws('; ',
    CASE WHEN {_nt('event_id')} IS NULL OR regexp_full_match({_nt('event_id')}, '[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]*') THEN 'missing event_id' END,
    CASE WHEN impressions_value IS NULL OR impressions_value < 0 THEN 'invalid impressions' END,
    CASE WHEN clicks_value IS NULL OR clicks_value < 0 THEN 'invalid clicks' END,
    CASE WHEN cost_value IS NULL OR cost_value < 0 THEN 'invalid cost' END,
    CASE WHEN clicks_over THEN 'clicks greater than impressions' END,
    CASE WHEN event_time IS NULL THEN 'invalid event_timestamp' END,
    CASE WHEN malformed THEN 'malformed row' END) AS rejection_reason
  FROM timed
)"""

# Winners: the first valid line per event id in arrival order, typed.
_WINNERS = """winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, batch_id, line_no) AS rn
    FROM tagged WHERE rejection_reason = ''
  ) WHERE rn = 1
),
typed AS (
  SELECT event_id, """ + ", ".join(
    f"{_nt(c)} AS {c}" for c in ["entity_id", "source", "event_type", "country"]
) + """,
    impressions_value AS impressions, clicks_value AS clicks, cost_value AS cost,
    event_time AS event_timestamp,
    CASE WHEN impressions_value = 0 THEN 0.0 ELSE clicks_value::DOUBLE / impressions_value END AS ctr,
    CASE WHEN clicks_value = 0 THEN 0.0 ELSE cost_value / clicks_value END AS cpc,
    CAST(event_time AS DATE) AS event_date, """ + _nt("tracking_url") + """ AS tracking_url,
    batch_id, line_no
  FROM winners
),
stored AS (
  SELECT event_id, entity_id, source, event_type, country, impressions, clicks, cost,
         CAST(timezone('UTC', event_timestamp) AS TIMESTAMP) AS event_timestamp, ctr, cpc, event_date, tracking_url
  FROM stored_events
),
fresh AS (
  SELECT * FROM typed t WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.event_id = t.event_id)
)"""

_EVENT_COLS = (
    "event_id, entity_id, source, event_type, country, impressions, clicks, cost, "
    "event_timestamp, ctr, cpc, event_date, tracking_url"
)


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


def _entity_metrics(where: str = "") -> str:
    money = "cost::VARCHAR::DECIMAL(38,18)"
    return f"""SELECT entity_id, source,
  SUM(impressions)::BIGINT AS total_impressions, SUM(clicks)::BIGINT AS total_clicks,
  ROUND(SUM({money}), 2)::DOUBLE AS total_cost,
  CASE WHEN SUM(impressions) = 0 THEN 0.0 ELSE SUM(clicks)::DOUBLE / SUM(impressions)::DOUBLE END AS ctr,
  CASE WHEN SUM(clicks) = 0 THEN 0.0 ELSE SUM({money})::DOUBLE / SUM(clicks)::DOUBLE END AS cpc
FROM stored_events {where}
GROUP BY entity_id, source"""


ENTITY_METRICS_SQL = _entity_metrics()
ENTITY_METRICS_SEARCH_SQL = _entity_metrics("WHERE source = 'search'")
ENTITY_LOOKUP_SQL = _entity_metrics("WHERE source = 'search' AND entity_id = 'cmp-000-00042'")
ENTITY_METRICS_APRIL_SQL = _entity_metrics(
    "WHERE event_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'"
)

TOP_ENTITIES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, entity_id ASC NULLS LAST,
                                        source ASC NULLS LAST) AS INTEGER) AS rank,
  entity_id, source, total_impressions, total_clicks, total_cost, ctr, cpc
FROM ({ENTITY_METRICS_SQL}) m
ORDER BY rank LIMIT 100"""

_SOURCE_COSTS = """SELECT source, SUM(cost::VARCHAR::DECIMAL(38,18)) AS cost_sum
FROM stored_events GROUP BY source ORDER BY cost_sum DESC, source ASC NULLS LAST LIMIT 1"""

TOP_SOURCE_SQL = f"SELECT source, cost_sum::DOUBLE AS source_cost FROM ({_SOURCE_COSTS}) t"

CONTRACT_CHECK_SQL = f"""SELECT batch_id, missing AS missing_columns,
  'Missing required columns: [' || array_to_string(list_transform(missing, lambda m: '''' || m || ''''), ', ') || ']' AS message
FROM (
  SELECT batch_id, list_sort(list_filter({_REQUIRED}, lambda c: NOT coalesce(list_contains(
      list_transform(header, lambda h, i: CASE WHEN i = 1 THEN ltrim(h, chr(65279)) ELSE h END), c), false))) AS missing
  FROM batches)
WHERE len(missing) > 0"""

REJECTION_REASONS_SQL = (
    _with(_FIELD_LINES, _TAGGED) + "SELECT batch_id, line_no, rejection_reason FROM tagged"
)
REJECTION_REASON_COUNTS_SQL = (
    _with(_FIELD_LINES, _TAGGED)
    + "SELECT rejection_reason, COUNT(*)::BIGINT AS lines FROM tagged "
    + "WHERE rejection_reason <> '' GROUP BY rejection_reason"
)
VALID_EVENTS_SQL = (
    _with(_FIELD_LINES, _TAGGED)
    + f"SELECT batch_id, line_no, {_FIELDS} FROM tagged WHERE rejection_reason = ''"
)
QUARANTINE_ROWS_SQL = (
    _with(_FIELD_LINES, _TAGGED)
    + f"SELECT batch_id, line_no, {_FIELDS}, rejection_reason FROM tagged WHERE rejection_reason <> ''"
)
COERCE_MEASURES_SQL = (
    _with(_FIELD_LINES, _TAGGED)
    + "SELECT batch_id, line_no, impressions_value AS impressions, clicks_value AS clicks, "
    + "cost_value AS cost FROM tagged"
)
NORMALIZE_TIMESTAMPS_SQL = (
    _with(_FIELD_LINES, _TAGGED)
    + "SELECT batch_id, line_no, event_time AS event_timestamp, CAST(event_time AS DATE) AS event_date "
    + "FROM tagged"
)
ROW_RATES_SQL = (
    _with(_FIELD_LINES, _TAGGED)
    + """SELECT batch_id, line_no,
  CASE WHEN impressions_value = 0 THEN 0.0 ELSE clicks_value::DOUBLE / impressions_value END AS ctr,
  CASE WHEN clicks_value = 0 THEN 0.0 ELSE cost_value / clicks_value END AS cpc
FROM tagged WHERE rejection_reason = ''"""
)
DEDUP_FIRST_SQL = (
    _with(_FIELD_LINES, _TAGGED, _WINNERS) + "SELECT event_id, batch_id, line_no FROM typed"
)
NEW_EVENTS_SQL = (
    _with(_FIELD_LINES, _TAGGED, _WINNERS) + "SELECT event_id, batch_id, line_no FROM fresh"
)
PARTITIONS_TOUCHED_SQL = (
    _with(_FIELD_LINES, _TAGGED, _WINNERS)
    + """SELECT f.event_date, COUNT(*)::BIGINT AS rows_inserted,
  COALESCE((SELECT COUNT(*) FROM stored_events s WHERE s.event_date = f.event_date), 0)::BIGINT AS rows_before
FROM fresh f GROUP BY f.event_date"""
)
DUPLICATE_CONFLICTS_SQL = (
    _with(_FIELD_LINES, _TAGGED)
    + """, valid AS (SELECT * FROM tagged WHERE rejection_reason = '')
SELECT event_id, COUNT(*)::BIGINT AS lines,
  COUNT(DISTINCT [entity_id, source, event_type, country, impressions, clicks, cost, event_timestamp])::BIGINT AS payloads,
  arg_min(batch_id, (received_at, batch_id, line_no)) AS winner_batch_id,
  arg_min(line_no, (received_at, batch_id, line_no)) AS winner_line_no
FROM valid GROUP BY event_id HAVING COUNT(*) >= 2"""
)
INGEST_BATCH_SQL = (
    _with(_FIELD_LINES, _TAGGED, _WINNERS)
    + f"SELECT {_EVENT_COLS} FROM stored UNION ALL SELECT {_EVENT_COLS} FROM fresh"
)
INGEST_FIRST_LOAD_SQL = _with(_FIELD_LINES, _TAGGED, _WINNERS) + f"SELECT {_EVENT_COLS} FROM typed"
INGEST_TEXT_BATCH_SQL = (
    _with(_TEXT_LINES, _TAGGED, _WINNERS)
    + f"SELECT {_EVENT_COLS} FROM stored UNION ALL SELECT {_EVENT_COLS} FROM fresh"
)
CSV_SCAN_SQL = (
    "WITH "
    + _TEXT_LINES.replace(
        "  WHERE b.stored_as = 'lines'\n    AND len(list_filter",
        "  WHERE true OR len(list_filter",
    ).replace("JOIN batches b USING (batch_id)", "LEFT JOIN batches b USING (batch_id)")
    + "\nSELECT batch_id, line_no, "
    + ", ".join(f"{_nt(f.strip())} AS {f.strip()}" for f in _FIELDS.split(","))
    + ", malformed FROM lines"
)
TEXT_QUARANTINE_ROWS_SQL = (
    _with(_TEXT_LINES, _TAGGED)
    + "SELECT batch_id, line_no, line, rejection_reason FROM tagged WHERE rejection_reason <> ''"
)
TOP_AFTER_INGEST_SQL = f"""WITH merged AS ({INGEST_BATCH_SQL}),
m AS ({_entity_metrics().replace('FROM stored_events', 'FROM merged')})
SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, entity_id ASC NULLS LAST, source ASC NULLS LAST) AS INTEGER) AS rank,
  entity_id, source, total_impressions, total_clicks, total_cost, ctr, cpc
FROM m ORDER BY rank LIMIT 100"""

SERVE_REQUESTS_SQL = f"""WITH m AS ({ENTITY_METRICS_SQL}),
req AS (SELECT request_id, source AS rs, entity_id AS re, COALESCE(row_limit, 100) AS lim FROM query_requests),
matched AS (
  SELECT r.request_id, r.lim, m.*,
    row_number() OVER (PARTITION BY r.request_id ORDER BY m.total_cost DESC, m.entity_id ASC NULLS LAST,
                       m.source ASC NULLS LAST) AS rn
  FROM req r JOIN m ON (r.rs IS NULL OR m.source = r.rs) AND (r.re IS NULL OR m.entity_id = r.re)
  WHERE r.lim BETWEEN 1 AND 1000)
SELECT request_id, CAST(rn AS INTEGER) AS rank, 'ok' AS status, entity_id, source, total_impressions,
  total_clicks, total_cost, ctr, cpc FROM matched WHERE rn <= lim
UNION ALL
SELECT request_id, 0, 'refused', NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM req
WHERE lim NOT BETWEEN 1 AND 1000"""

VALIDATION_COUNTS_SQL = (
    _with(_FIELD_LINES, _TAGGED)
    + """, f AS (SELECT
  ({nt_id} IS NULL OR regexp_full_match({nt_id}, '[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]*')) AS c0,
  impressions_value IS NULL AS c1, coalesce(impressions_value < 0, false) AS c2,
  clicks_value IS NULL AS c3, coalesce(clicks_value < 0, false) AS c4,
  cost_value IS NULL AS c5, coalesce(cost_value < 0, false) AS c6,
  clicks_over AS c7, event_time IS NULL AS c8 FROM tagged)
SELECT * FROM (VALUES
  ('event_id must be present', (SELECT count_if(c0) FROM f)),
  ('impressions must be numeric', (SELECT count_if(c1) FROM f)),
  ('impressions must be >= 0', (SELECT count_if(c2) FROM f)),
  ('clicks must be numeric', (SELECT count_if(c3) FROM f)),
  ('clicks must be >= 0', (SELECT count_if(c4) FROM f)),
  ('cost must be numeric', (SELECT count_if(c5) FROM f)),
  ('cost must be >= 0', (SELECT count_if(c6) FROM f)),
  ('clicks must be <= impressions', (SELECT count_if(c7) FROM f)),
  ('event_timestamp must be parseable', (SELECT count_if(c8) FROM f))) AS v("check", failing_lines)""".format(
        nt_id=_nt("event_id")
    )
)

DAILY_ENTITY_METRICS_SQL = """SELECT entity_id, source, event_date,
  SUM(impressions)::BIGINT AS total_impressions, SUM(clicks)::BIGINT AS total_clicks,
  ROUND(SUM(cost::VARCHAR::DECIMAL(38,18)), 2)::DOUBLE AS total_cost,
  CASE WHEN SUM(impressions) = 0 THEN 0.0 ELSE SUM(clicks)::DOUBLE / SUM(impressions)::DOUBLE END AS ctr,
  CASE WHEN SUM(clicks) = 0 THEN 0.0 ELSE SUM(cost::VARCHAR::DECIMAL(38,18))::DOUBLE / SUM(clicks)::DOUBLE END AS cpc
FROM stored_events GROUP BY entity_id, source, event_date"""

QUARANTINE_BY_FILE_SQL = (
    _with(_FIELD_LINES, _TAGGED)
    + """SELECT t.batch_id, b.exporter, t.rejection_reason, COUNT(*)::BIGINT AS lines
FROM tagged t JOIN batches b USING (batch_id)
WHERE t.rejection_reason <> '' GROUP BY t.batch_id, b.exporter, t.rejection_reason"""
)

LATE_EVENTS_SQL = (
    _with(_FIELD_LINES, _TAGGED, _WINNERS)
    + """SELECT f.batch_id, b.exporter, COUNT(*)::BIGINT AS inserted,
  COUNT(*) FILTER (WHERE CAST(timezone('UTC', b.received_at) AS DATE) - f.event_date > 1)::BIGINT AS late,
  MAX(CAST(timezone('UTC', b.received_at) AS DATE) - f.event_date)::INTEGER AS max_lag_days
FROM fresh f JOIN batches b USING (batch_id) GROUP BY f.batch_id, b.exporter"""
)

_BOTH_LINES = (
    _FIELD_LINES
    + ",\n"
    + _TEXT_LINES.replace("accepted", "text_accepted").replace("lines AS (", "text_lines AS (")
    + ",\nall_lines AS (SELECT * FROM lines UNION ALL SELECT * FROM text_lines)"
)
INGEST_ALL_LANDED_SQL = (
    _with(_BOTH_LINES, _TAGGED.replace("FROM lines", "FROM all_lines"), _WINNERS)
    + f"SELECT {_EVENT_COLS} FROM stored UNION ALL SELECT {_EVENT_COLS} FROM fresh"
)

QUARANTINE_SINK_SQL = (
    _with(_FIELD_LINES, _TAGGED)
    + "SELECT CAST(batch_id AS VARCHAR) AS batch_id, CAST(line_no AS VARCHAR) AS line_no, "
    + f"{_FIELDS}, rejection_reason FROM tagged WHERE rejection_reason <> ''"
)

STRICT_VALIDATION_SQL = (
    _with(_FIELD_LINES, _TAGGED)
    + """, flags AS (
  SELECT batch_id,
    bool_or({nt_id} IS NULL OR regexp_full_match({nt_id}, '[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]*')) AS c0,
    bool_or(impressions_value IS NULL) AS c1, bool_or(coalesce(impressions_value < 0, false)) AS c2,
    bool_or(clicks_value IS NULL) AS c3, bool_or(coalesce(clicks_value < 0, false)) AS c4,
    bool_or(cost_value IS NULL) AS c5, bool_or(coalesce(cost_value < 0, false)) AS c6,
    bool_or(clicks_over) AS c7, bool_or(event_time IS NULL) AS c8
  FROM tagged GROUP BY batch_id),
files AS (
  SELECT batch_id, list_sort(list_filter({required}, lambda c: NOT coalesce(list_contains(
      list_transform(header, lambda h, i: CASE WHEN i = 1 THEN ltrim(h, chr(65279)) ELSE h END), c), false))) AS missing
  FROM batches WHERE stored_as = 'fields')
SELECT f.batch_id, CASE
  WHEN len(f.missing) > 0 THEN 'Missing required columns: [' || array_to_string(list_transform(f.missing, lambda m: '''' || m || ''''), ', ') || ']'
  WHEN c0 THEN 'event_id must be present'
  WHEN c1 THEN 'impressions must be numeric' WHEN c2 THEN 'impressions must be >= 0'
  WHEN c3 THEN 'clicks must be numeric' WHEN c4 THEN 'clicks must be >= 0'
  WHEN c5 THEN 'cost must be numeric' WHEN c6 THEN 'cost must be >= 0'
  WHEN c7 THEN 'clicks must be <= impressions' WHEN c8 THEN 'event_timestamp must be parseable'
  END AS error
FROM files f LEFT JOIN flags g USING (batch_id)""".format(nt_id=_nt("event_id"), required=_REQUIRED)
)

DATASET_INTEGRITY_SQL = """WITH e AS (
  SELECT *, COUNT(*) OVER (PARTITION BY event_id) AS n,
    CASE WHEN impressions = 0 THEN 0.0 ELSE clicks::DOUBLE / impressions END AS ctr_want,
    CASE WHEN clicks = 0 THEN 0.0 ELSE cost / clicks END AS cpc_want
  FROM stored_events)
SELECT * FROM (VALUES
  ('duplicate event_id', (SELECT COUNT(*) FROM e WHERE n > 1 OR event_id IS NULL)),
  ('blank event_id', (SELECT COUNT(*) FROM e WHERE event_id IS NULL OR event_id IN """ + _TOKENS + """
      OR regexp_full_match(event_id, '[\\s\\x{0B}\\x{85}\\p{Z}]*'))),
  ('negative measure', (SELECT COUNT(*) FROM e WHERE coalesce(impressions < 0 OR clicks < 0 OR cost < 0, true)
      OR impressions IS NULL OR clicks IS NULL OR cost IS NULL)),
  ('clicks greater than impressions', (SELECT COUNT(*) FROM e WHERE coalesce(clicks > impressions, true))),
  ('event_date mismatch', (SELECT COUNT(*) FROM e
      WHERE coalesce(event_date <> CAST(timezone('UTC', event_timestamp) AS DATE), true))),
  ('ctr mismatch', (SELECT COUNT(*) FROM e WHERE ctr IS NULL OR clicks IS NULL OR impressions IS NULL
      OR abs(ctr - ctr_want) > 1e-9 * abs(ctr_want) OR isnan(ctr))),
  ('cpc mismatch', (SELECT COUNT(*) FROM e WHERE cpc IS NULL OR cost IS NULL OR clicks IS NULL
      OR abs(cpc - cpc_want) > 1e-9 * abs(cpc_want) OR isnan(cpc)))
) AS v("check", failing_rows)"""

STORED_CONFLICTS_SQL = (
    _with(_FIELD_LINES, _TAGGED, _WINNERS)
    + """SELECT t.event_id, t.batch_id, t.line_no, list_filter([
    CASE WHEN t.entity_id IS DISTINCT FROM s.entity_id THEN 'entity_id' END,
    CASE WHEN t.source IS DISTINCT FROM s.source THEN 'source' END,
    CASE WHEN t.event_type IS DISTINCT FROM s.event_type THEN 'event_type' END,
    CASE WHEN t.country IS DISTINCT FROM s.country THEN 'country' END,
    CASE WHEN t.impressions IS DISTINCT FROM s.impressions THEN 'impressions' END,
    CASE WHEN t.clicks IS DISTINCT FROM s.clicks THEN 'clicks' END,
    CASE WHEN t.cost IS DISTINCT FROM s.cost THEN 'cost' END,
    CASE WHEN t.event_timestamp IS DISTINCT FROM s.event_timestamp THEN 'event_timestamp' END],
  lambda x: x IS NOT NULL) AS differing
FROM typed t JOIN stored s USING (event_id)"""
)

PARTITIONED_WRITE_SQL = f"""WITH merged AS ({INGEST_BATCH_SQL})
SELECT event_date, COUNT(*)::BIGINT AS rows FROM merged GROUP BY event_date"""

_ALL_TAGGED = _TAGGED.replace("FROM lines", "FROM all_lines")


def _refused(lines: str) -> str:
    return (
        _with(lines.replace("false))) = 0", "false))) > 0"), _TAGGED)
        + "SELECT batch_id, line_no, cost_value, 'refused' AS outcome FROM tagged"
    )


SPEND_RECONCILIATION_SQL = (
    _with(_BOTH_LINES, _ALL_TAGGED, _WINNERS)
    + f""", outcomes AS (
  SELECT t.batch_id, t.line_no, t.cost_value, CASE
    WHEN t.rejection_reason <> '' THEN 'rejected'
    WHEN w.batch_id IS NULL THEN 'duplicate'
    WHEN w.event_id IN (SELECT event_id FROM stored) THEN 'already stored'
    ELSE 'inserted' END AS outcome
  FROM (SELECT DISTINCT ON (batch_id, line_no) * FROM tagged) t
  LEFT JOIN winners w ON w.batch_id = t.batch_id AND w.line_no = t.line_no
  UNION ALL ({_refused(_FIELD_LINES)}) UNION ALL ({_refused(_TEXT_LINES)}))
SELECT o.batch_id, o.outcome, b.exporter, COUNT(*)::BIGINT AS lines,
  coalesce(SUM(o.cost_value::VARCHAR::DECIMAL(38,18)), 0)::DOUBLE AS cost
FROM outcomes o JOIN batches b USING (batch_id) GROUP BY o.batch_id, o.outcome, b.exporter"""
)

_DAILY_SUMS = """SELECT event_date, entity_id, source, COUNT(*)::BIGINT AS n,
  SUM(impressions) AS i, SUM(clicks) AS k, SUM(cost::VARCHAR::DECIMAL(38,18)) AS c"""

INGEST_THEN_RESTATEMENTS_SQL = (
    _with(_BOTH_LINES, _ALL_TAGGED, _WINNERS)
    + f""", b AS ({_DAILY_SUMS} FROM stored GROUP BY ALL),
f AS ({_DAILY_SUMS} FROM fresh GROUP BY ALL),
a AS ({_DAILY_SUMS} FROM (SELECT {_EVENT_COLS} FROM stored UNION ALL SELECT {_EVENT_COLS} FROM fresh) GROUP BY ALL)
SELECT b.event_date, b.entity_id, b.source, f.n AS events_added,
  b.i::BIGINT AS impressions_before, a.i::BIGINT AS impressions_after,
  b.k::BIGINT AS clicks_before, a.k::BIGINT AS clicks_after,
  ROUND(b.c, 2)::DOUBLE AS cost_before, ROUND(a.c, 2)::DOUBLE AS cost_after,
  CASE WHEN b.i = 0 THEN 0.0 ELSE b.k::DOUBLE / b.i::DOUBLE END AS ctr_before,
  CASE WHEN a.i = 0 THEN 0.0 ELSE a.k::DOUBLE / a.i::DOUBLE END AS ctr_after,
  CASE WHEN b.k = 0 THEN 0.0 ELSE b.c::DOUBLE / b.k::DOUBLE END AS cpc_before,
  CASE WHEN a.k = 0 THEN 0.0 ELSE a.c::DOUBLE / a.k::DOUBLE END AS cpc_after
FROM b
JOIN f ON (b.event_date, b.entity_id, b.source) IS NOT DISTINCT FROM (f.event_date, f.entity_id, f.source)
JOIN a ON (b.event_date, b.entity_id, b.source) IS NOT DISTINCT FROM (a.event_date, a.entity_id, a.source)"""
)

# Text files that are refused as they are, with two renamed columns read as what they mean.
_RENAMED_LINES = _TEXT_LINES.replace("heads AS (", "landed_heads AS (").replace(
    "accepted AS (",
    f"""heads AS (
  SELECT batch_id, list_transform(names, lambda n: CASE
      WHEN n = 'event_ts' AND NOT list_contains(names, 'event_timestamp') THEN 'event_timestamp'
      WHEN n = 'Clicks' AND NOT list_contains(names, 'clicks') THEN 'clicks' ELSE n END) AS names
  FROM landed_heads
  WHERE len(list_filter({_REQUIRED}, lambda c: NOT coalesce(list_contains(names, c), false))) > 0
),
accepted AS (""",
)

RECOVER_REFUSED_FILES_SQL = f"""WITH merged AS ({INGEST_ALL_LANDED_SQL}),
recovered AS ({_with(_RENAMED_LINES, _TAGGED, _WINNERS)} SELECT {_EVENT_COLS} FROM typed)
SELECT * FROM merged UNION ALL
SELECT * FROM recovered r WHERE NOT EXISTS (SELECT 1 FROM merged m WHERE m.event_id = r.event_id)"""
