"""DuckDB reference SQL for the trip entry points, written for readability and verified by the tests."""

TRIP_AGGREGATES = "count(*) AS trips, sum(trip_duration)::BIGINT AS total_duration"

_RANGE_AVERAGE_SQL = """
SELECT passenger_count, count(*) AS trips, avg(trip_duration) AS avg_duration
FROM taxi_trips
WHERE strftime(pickup_datetime, '%Y-%m') IN ('2016-01', '2016-02')
GROUP BY ALL
"""

TAXI_RANGE_AVERAGE = f"SELECT passenger_count, avg_duration FROM ({_RANGE_AVERAGE_SQL})"

TAXI_LAYOUT_COMPARISON = f"SELECT unnest(['plain', 'clustered', 'monthly']) AS layout, * FROM ({_RANGE_AVERAGE_SQL})"

TAXI_TIME_CLUSTERING = f"""
SELECT pickup_datetime::DATE AS pickup_day, {TRIP_AGGREGATES},
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM taxi_trips
GROUP BY ALL
"""

TAXI_MONTH_PARTITIONS = f"""
SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, {TRIP_AGGREGATES} FROM taxi_trips GROUP BY ALL
"""


def _statistics(column: str, value_template: str = "{}::VARCHAR") -> str:
    return f"""
SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
       count(DISTINCT {column}) AS distinct_count,
       {value_template.format(f"min({column})")} AS min_value, {value_template.format(f"max({column})")} AS max_value
FROM taxi_trips
"""


TAXI_COLUMN_STATISTICS = "UNION ALL".join(
    [
        _statistics("trip_id"),
        _statistics("pickup_datetime", "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"),
        _statistics("passenger_count"),
        _statistics("trip_duration"),
        _statistics("upload_mode"),
    ]
)
