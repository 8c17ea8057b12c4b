"""Independent SQL statements of the feed variants, the CSV ingest and the stock state.

DuckDB queries over views named after the source tables; they reuse the feed
stages of feed_sql with another stock source, combination or de-stock test.
"""

from kitfeed.plans.feed_sql import FEED_SELECT, feed_stages

# The CSV field grammar: quoted, unquoted without a leading quote, or empty.
_F = r'("(?:[^"]|"")*"|[^,"][^,]*|)'
_TOKEN = r'(?:^|,)("(?:[^"]|"")*"|[^,]*)'
_NUM = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"


def _text(i: int) -> str:
    return (f"case when f[{i}] = '\\N' then null "
            f"when starts_with(f[{i}], '\"') then replace(substr(f[{i}], 2, length(f[{i}]) - 2), '\"\"', '\"') "
            f"else f[{i}] end")


def _num(i: int) -> str:
    v = _text(i)
    return (f"case when f[{i}] = '\\N' then null when ({v}) = '' then 0.0 "
            f"else coalesce(try_cast(nullif(regexp_extract({v}, '{_NUM}', 1), '') as double), 0.0) end")


def _parsed(table: str, kinds) -> str:
    n = len(kinds)
    pattern = _F + ("," + _F) * (n - 1)
    cols = []
    for i, (name, kind) in enumerate(kinds, 1):
        if kind == "text":
            cols.append(f"{_text(i)} as {name}")
        elif kind == "int":
            cols.append(f"cast(trunc({_num(i)}) as integer) as {name}")
        else:
            cols.append(f"{_num(i)} as {name}")
    return f"""
select file_name, line_no, {', '.join(cols)}
from (
  select file_name, line_no, regexp_extract_all(line, '{_TOKEN}', 1) as f
  from {table}
  where line_no <> 1 and trim(line) <> '' and regexp_full_match(line, '{pattern}')
)
"""


STOCK_EXPORT_INGEST = _parsed("stock_export_lines", (
    ("item", "text"), ("location", "text"), ("sublocation", "text"), ("serial", "text"),
    ("qty", "int"),
))

BOM_EXPORT_INGEST = _parsed("bom_export_lines", (
    ("base_part", "text"), ("kit_cost", "num"), ("component_1", "text"), ("need_1", "num"),
    ("component_2", "text"), ("need_2", "num"), ("component_3", "text"), ("need_3", "num"),
    ("backup_1", "text"), ("backup_need_1", "num"), ("backup_2", "text"), ("backup_need_2", "num"),
))

CHANNEL_FEED_LOCATION_TOTALS = feed_stages(agg="sum") + FEED_SELECT

CHANNEL_FEED_FULL_DESTOCK = feed_stages(
    destock="(contains(lower(s.part), '46-') or contains(lower(s.part), '47-'))"
) + FEED_SELECT

CHANNEL_FEED_FROM_STOCK_EXPORT = feed_stages(active=f"""
  select coalesce(item, '') as item, coalesce(location, '') as location,
         coalesce(cast(qty as double), 0.0) as qty
  from ({STOCK_EXPORT_INGEST})
""") + FEED_SELECT

STOCK_STATE = """
select name, location_id, sublocation, serial, quantity_available, is_active, last_modified,
       fetched_at
from (
  select *, row_number() over (
    partition by name, location_id, sublocation, serial
    order by last_modified desc nulls last, fetched_at desc nulls last,
             quantity_available desc nulls last, is_active desc nulls last) as rn
  from stock_levels
) where rn = 1
"""

CHANNEL_FEED_LATEST_RECORDS = feed_stages(active=f"""
  select coalesce(name, '') as item, coalesce(location_id, '') as location,
         coalesce(quantity_available, 0.0) as qty
  from ({STOCK_STATE}) where is_active > 0
""") + FEED_SELECT

_BEFORE_CUTOFF = """
  select coalesce(name, '') as item, coalesce(location_id, '') as location,
         coalesce(quantity_available, 0.0) as qty
  from stock_levels
  where is_active > 0 and fetched_at < timestamptz '2026-12-31 00:00:00+00'
"""

FEED_DELTA = f"""
with o as ({feed_stages(active=_BEFORE_CUTOFF) + FEED_SELECT}),
n as ({feed_stages() + FEED_SELECT})
select coalesce(o.listing_id, n.listing_id) as listing_id, o.part as old_part, o.qty as old_qty,
       n.part as new_part, n.qty as new_qty
from o full outer join n on o.listing_id is not distinct from n.listing_id
where o.escrow_qty is null or n.escrow_qty is null
   or o.part is distinct from n.part or o.qty is distinct from n.qty
"""

RECONCILE_EXPORT_WITH_LIVE = f"""
with live as (
  select coalesce(name, '') as item, coalesce(location_id, '') as location,
         coalesce(quantity_available, 0.0) as qty, 'live' as side
  from stock_levels where is_active > 0
),
exp as (
  select coalesce(item, '') as item, coalesce(location, '') as location,
         coalesce(cast(qty as double), 0.0) as qty, 'export' as side
  from ({STOCK_EXPORT_INGEST})
),
u as (select * from live union all select * from exp),
g as (
  select min(item) as item, location,
         count(*) filter (where side = 'live') as live_rows,
         count(*) filter (where side = 'export') as export_rows,
         coalesce(sum(qty) filter (where side = 'live'), 0.0) as live_qty,
         coalesce(sum(qty) filter (where side = 'export'), 0.0) as export_qty
  from u group by lower(strip_accents(item)), location
)
select *, case when export_rows = 0 then 'live_only' when live_rows = 0 then 'export_only'
               when live_qty = export_qty then 'match' else 'differ' end as status
from g
"""

_BOM_COLS = ("kit_cost, component_1, need_1, component_2, need_2, component_3, need_3, "
             "backup_1, backup_need_1, backup_2, backup_need_2")

BOM_REVISION_CHANGES = f"""
with u as (
  select base_part, {_BOM_COLS}, 1 as o_, 0 as n_ from kit_boms
  union all
  select base_part, {_BOM_COLS}, 0, 1 from ({BOM_EXPORT_INGEST})
),
v as (
  select lower(strip_accents(base_part)) as k, {_BOM_COLS}, max(o_) as o_, max(n_) as n_
  from u group by all
),
b as (select lower(strip_accents(base_part)) as k, min(base_part) as base_part from u group by 1)
select b.base_part, sum(o_) as old_versions, sum(n_) as new_versions,
       case when sum(o_) = 0 then 'added' when sum(n_) = 0 then 'removed'
            when min(o_ * n_) = 1 then 'same' else 'changed' end as status
from v join b on v.k is not distinct from b.k
group by v.k, b.base_part
"""

HEAVY_HITTER_ITEMS = """
select name, count(*) as approx_rows,
       count(*) / (select count(*) from stock_levels) as share
from stock_levels where name is not null
group by name
having count(*) >= 0.01 * (select count(*) from stock_levels)
"""

_F32 = "cast(cast({} as float) as double)"


def _f(x: str) -> str:
    return _F32.format(x)


CHANNEL_FEED_STORAGE_FAITHFUL = rf"""
with
active as (
  select substr(coalesce(name, ''), 1, 150) as item, substr(coalesce(location_id, ''), 1, 25) as location,
         {_f("coalesce(quantity_available, 0.0)")} as qty
  from stock_levels where is_active > 0
),
kept as (
  select * from product_details
  where part is not null
    and not (upper(substr(part, 1, 3)) = 'BIL' and contains(lower(part), 'cc'))
),
s2 as (
  select substr(p.part, 1, 75) as part, {_f("coalesce(a.qty, 0.0)")} as qty,
         substr(p.cost, 1, 50) as cost,
         substr(replace(replace(p.part, '-', ''), ' ', ''), 1, 50) as part_key
  from kept p left join active a on lower(strip_accents(p.part)) = lower(strip_accents(a.item))
),
cat_stock as (select lower(strip_accents(part)) as k, min(qty) as qty from s2 group by 1),
asm_lines as (
  select * from listing_sets
  where contains(lower(product_line), 'assem') and contains(lower(product_line), '6112')
),
asm_vals as (
  select part_1 as pn from asm_lines union all select part_2 from asm_lines
  union all select part_3 from asm_lines union all select part_4 from asm_lines
  union all select part_5 from asm_lines
),
asm_parts as (
  select min(pn) as part from asm_vals
  where pn is not null and pn <> '' and (contains(pn, '46-') or contains(pn, '47-'))
  group by lower(strip_accents(pn))
),
asm as (
  select substr(part, 1, 75) as part,
         substr(case when instr(part, '_') > 0 then substr(part, 1, instr(part, '_') - 1) else '' end, 1, 75)
           as base_part
  from asm_parts
),
bom as (
  select distinct substr(base_part, 1, 50) as base_part, {_f("kit_cost")} as kit_cost,
    substr(component_1, 1, 50) as component_1, {_f("need_1")} as need_1,
    substr(component_2, 1, 50) as component_2, {_f("need_2")} as need_2,
    substr(component_3, 1, 50) as component_3, {_f("need_3")} as need_3,
    substr(backup_1, 1, 50) as backup_1, {_f("backup_need_1")} as backup_need_1,
    substr(backup_2, 1, 50) as backup_2, {_f("backup_need_2")} as backup_need_2
  from kit_boms
),
acs as (
  select substr(a.part, 1, 50) as part, substr(a.base_part, 1, 50) as base_part,
         replace(replace(a.part, '-', ''), ' ', '') as assembly_key,
         {_f("coalesce(b.kit_cost, 0.0)")} as kit_cost,
         {_f("coalesce(s0.qty, 0.0)")} as base_qty,
         b.component_1, b.need_1, {_f("coalesce(s1.qty, 0.0)")} as stock_1,
         b.component_2, b.need_2, {_f("coalesce(s2_.qty, 0.0)")} as stock_2,
         b.component_3, b.need_3, {_f("coalesce(s3.qty, 0.0)")} as stock_3,
         b.backup_1, b.backup_need_1, {_f("coalesce(b1.qty, 0.0)")} as backup_stock_1,
         b.backup_2, b.backup_need_2, {_f("coalesce(b2.qty, 0.0)")} as backup_stock_2
  from asm a
  left join bom b on lower(strip_accents(a.base_part)) = lower(strip_accents(b.base_part))
  left join cat_stock s0 on lower(strip_accents(a.base_part)) = s0.k
  left join cat_stock s1 on lower(strip_accents(b.component_1)) = s1.k
  left join cat_stock s2_ on lower(strip_accents(b.component_2)) = s2_.k
  left join cat_stock s3 on lower(strip_accents(b.component_3)) = s3.k
  left join cat_stock b1 on lower(strip_accents(b.backup_1)) = b1.k
  left join cat_stock b2 on lower(strip_accents(b.backup_2)) = b2.k
),
slots as (
  select *,
    (case when need_1 > 0 then floor(stock_1 / need_1) else 999 end)
    + (case when lower(strip_accents(backup_1)) = lower(strip_accents(component_1)) then 0
            when backup_need_1 > 0 then floor(backup_stock_1 / backup_need_1) else 0 end) as slot_1,
    (case when need_2 > 0 then floor(stock_2 / need_2) else 999 end)
    + (case when lower(strip_accents(backup_2)) = lower(strip_accents(component_2)) then 0
            when backup_need_2 > 0 then floor(backup_stock_2 / backup_need_2) else 0 end) as slot_2,
    (case when need_3 > 0 then floor(stock_3 / need_3) else 999 end) as slot_3
  from acs
),
avail as (
  select *,
    case when exists (select 1 from feed_rules r
                      where r.kind = 'block' and contains(lower(slots.part), lower(r.marker)))
         then 0.0 else least(base_qty, slot_1, slot_2, slot_3) end as buildable_qty
  from slots
),
stacked as (
  select part, qty,
         {_f("case when cost is null then null else coalesce(try_cast(nullif(regexp_extract(cost, " +
             "'^\\s*([+-]?(?:\\d+\\.?\\d*|\\.\\d+)(?:[eE][+-]?\\d+)?)', 1), '') as double), 0.0) end")} as cost,
         part_key, 'catalogue' as origin
  from s2
  union all
  select part, buildable_qty, {_f("kit_cost")}, assembly_key, 'assembly' from avail
),
sellable as (
  select trim(s.part, ' ') as part,
    case when upper(substr(s.part, 1, 3)) = 'BIL' and not contains(lower(s.part), 'cc')
              and exists (select 1 from feed_rules r where r.kind = 'destock'
                          and contains(lower(s.part), lower(r.marker)))
         then 0.0
         when (select arg_min(r.cap, r.rule_id) from feed_rules r
               where r.kind = 'cap' and contains(lower(s.part), lower(r.marker))) is not null
         then least(s.qty, (select arg_min(r.cap, r.rule_id) from feed_rules r
                            where r.kind = 'cap' and contains(lower(s.part), lower(r.marker))))
         else s.qty end as qty,
    s.cost, s.part_key, s.origin
  from stacked s
),
eligible as (
  select * from listing_sets
  where not contains(listing_key, ' ') and ends_with(listing_key, '.1')
),
cand as (
  select e.listing_id, e.listing_key, coalesce(s.part, '') as part,
         coalesce(s.qty, 0.0) as qty, coalesce(s.origin, 'none') as origin
  from eligible e
  left join sellable s on lower(strip_accents(e.listing_key)) = lower(strip_accents(s.part || '.1'))
),
picked as (
  select *, row_number() over (
    partition by listing_id
    order by case origin when 'catalogue' then 0 when 'assembly' then 1 else 2 end,
             qty, part, listing_key, listing_id) as rn
  from cand
)
select substr(listing_id, 1, 60) as listing_id, substr(part, 1, 99) as part,
       cast(qty as float) as qty, cast(0.0 as float) as escrow_qty
from picked where rn = 1
"""
