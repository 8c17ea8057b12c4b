"""Independent SQL of what the streaming jobs hold once the whole stream has arrived.

DuckDB queries over views named after the source tables: the same
aggregations in batch, which the streams must equal.
"""

STOCK_ACTIVITY_BY_HOUR = """
select location_id, date_trunc('hour', last_modified) as hour_start, count(*) as records,
       count(distinct name) as items, sum(coalesce(quantity_available, 0.0)) as qty_sum
from stock_levels where last_modified is not null
group by 1, 2
"""
