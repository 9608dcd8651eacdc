"""DuckDB reference queries for :mod:`tideledger.plans.packages`."""

from tideledger.plans.shared_sql import LATEST_RUNS, REPORTS

INSTALLED_PACKAGES = f"""
WITH {LATEST_RUNS}
SELECT DISTINCT host_id, pkg_name, pkg_version FROM installed
"""

REFRESHED_HOST_PACKAGES = f"""
WITH {REPORTS}, {LATEST_RUNS},
both_origins AS (
    SELECT host_id, pkg_name, pkg_arch, pkg_version, unix_time, 'stored' AS origin FROM entries
    UNION
    SELECT host_id, payload ->> 'name', coalesce(payload ->> 'arch', ''),
           coalesce(payload ->> 'version', ''), unix_time, 'stream'
    FROM payload_rows
    WHERE query_no = '4' AND (payload ->> 'name') <> ''
)
SELECT * FROM both_origins
QUALIFY rank() OVER (PARTITION BY host_id ORDER BY unix_time DESC, origin = 'stream' DESC) = 1
"""

PACKAGE_CHANGES = f"""
WITH {LATEST_RUNS},
runs AS (
    SELECT *, lag(unix_time) OVER (PARTITION BY host_id ORDER BY unix_time) AS previous_time
    FROM (SELECT DISTINCT host_id, unix_time FROM entries)
    QUALIFY previous_time IS NOT NULL
),
earlier AS (
    SELECT runs.*, pkg_name, pkg_arch, max(pkg_version) AS old_version
    FROM runs JOIN entries ON entries.host_id = runs.host_id AND entries.unix_time = previous_time
    GROUP BY ALL
),
later AS (
    SELECT runs.*, pkg_name, pkg_arch, max(pkg_version) AS new_version
    FROM runs JOIN entries USING (host_id, unix_time)
    GROUP BY ALL
)
SELECT host_id, unix_time, pkg_name, pkg_arch,
       CASE WHEN old_version IS NULL THEN 'installed' WHEN new_version IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       previous_time, old_version, new_version
FROM earlier FULL JOIN later USING (host_id, unix_time, previous_time, pkg_name, pkg_arch)
WHERE old_version IS DISTINCT FROM new_version
"""

PACKAGE_VERSION_SPREAD = f"""
WITH {LATEST_RUNS},
per_version AS (
    SELECT pkg_name, pkg_version, count(DISTINCT host_id) AS host_count FROM installed GROUP BY ALL
),
per_package AS (SELECT pkg_name, count(DISTINCT host_id) AS package_hosts FROM installed GROUP BY ALL)
SELECT *, host_count / package_hosts AS share,
       row_number() OVER (PARTITION BY pkg_name ORDER BY host_count DESC, pkg_version)::INT
           AS version_rank
FROM per_version JOIN per_package USING (pkg_name)
"""

SIMILAR_HOSTS = f"""
WITH {LATEST_RUNS},
members AS (
    SELECT *, count(*) OVER (PARTITION BY host_id) AS set_size
    FROM (SELECT DISTINCT host_id, pkg_name FROM installed)
)
SELECT a.host_id AS host_a, b.host_id AS host_b, count(*) AS shared_packages,
       count(*) / (a.set_size + b.set_size - count(*)) AS similarity
FROM members a JOIN members b ON a.pkg_name = b.pkg_name AND a.host_id < b.host_id
GROUP BY a.host_id, b.host_id, a.set_size, b.set_size
HAVING 5 * count(*) >= 4 * (a.set_size + b.set_size - count(*))
"""
