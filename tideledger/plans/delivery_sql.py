"""DuckDB reference queries for :mod:`tideledger.plans.delivery`."""

from tideledger.plans.shared_sql import REPORTS

SCHEDULE_GAPS = f"""
WITH {REPORTS}
SELECT host_id, query_name,
       lag(unix_time) OVER (PARTITION BY host_id, query_name ORDER BY unix_time) AS gap_start,
       unix_time AS gap_end, (2 * (gap_end - gap_start) + pause) // (2 * pause) - 1 AS missed_runs
FROM (
    SELECT DISTINCT host_id, query_name, unix_time, [50, 20, 30, 100][query_no::INT] AS pause
    FROM reports
)
QUALIFY missed_runs >= 1
"""

LATE_REPORTS = f"""
WITH {REPORTS},
lags AS (
    SELECT host_id, floor(epoch(msg_timestamp))::BIGINT - unix_time AS lag,
           unix_time < max(unix_time) OVER (
               PARTITION BY host_id, query_name ORDER BY msg_timestamp, msg_partition, msg_offset
           ) AS is_late
    FROM reports
)
SELECT host_id, count(*) AS report_count, min(lag) AS min_lag,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag, max(lag) AS max_lag,
       count(*) FILTER (is_late) AS out_of_order
FROM lags
GROUP BY host_id
"""

SORTED_DELIVERY_LAGS = f"""
WITH {REPORTS}
SELECT query_name, msg_timestamp::DATE AS arrival_day,
       list_sort(list(epoch_ms(msg_timestamp) - 1000 * unix_time)) AS lags
FROM reports
GROUP BY ALL
"""

EXACT_ACTIVE_HOSTS = f"""
WITH {REPORTS}
SELECT query_name, period, count(*) AS report_count, count(DISTINCT host_id) AS hosts
FROM (
    SELECT query_name, host_id,
           unnest([strftime(msg_timestamp, '%Y-%m-%d %H'), strftime(msg_timestamp, '%Y-%m-%d'), 'all'])
               AS period
    FROM reports
)
GROUP BY ALL
"""
