"""Independent SQL statements of the audits and reports, for checking the DataFrame plans.

DuckDB queries over views named after the source tables; see feed_sql for the
shared feed stages they extend.
"""

from kitfeed.plans.feed_sql import FEED_STAGES

ACTIVE_RAW = """
with a as (
  select coalesce(name, '') as name, location_id, coalesce(quantity_available, 0.0) as qty
  from stock_levels where is_active > 0
)
"""

LEGACY_PARTS_EXCLUDED = """
select * from product_details
where part is null or (upper(substr(part, 1, 3)) = 'BIL' and contains(lower(part), 'cc'))
"""

LISTING_PARTS_UNPIVOTED = """
with u as (
  select listing_id, listing_key, product_line, 1 as slot, part_1 as part from listing_sets
  union all select listing_id, listing_key, product_line, 2, part_2 from listing_sets
  union all select listing_id, listing_key, product_line, 3, part_3 from listing_sets
  union all select listing_id, listing_key, product_line, 4, part_4 from listing_sets
  union all select listing_id, listing_key, product_line, 5, part_5 from listing_sets
)
select * from u where part is not null and part <> ''
"""

DESTOCKED_PARTS = FEED_STAGES + """
select trim(s.part, ' ') as part, cast(s.qty as double) as qty_before,
       (select min(r.rule_id) from feed_rules r
        where r.kind = 'destock' and contains(lower(s.part), lower(r.marker))) as rule_id,
       s.origin
from stacked s
where upper(substr(s.part, 1, 3)) = 'BIL' and not contains(lower(s.part), 'cc')
  and exists (select 1 from feed_rules r
              where r.kind = 'destock' and contains(lower(s.part), lower(r.marker)))
"""

CAPPED_PARTS = FEED_STAGES + """
, c as (
  select s.*,
    (select min(r.rule_id) from feed_rules r
     where r.kind = 'cap' and contains(lower(s.part), lower(r.marker))) as rid,
    (select arg_min(r.cap, r.rule_id) from feed_rules r
     where r.kind = 'cap' and contains(lower(s.part), lower(r.marker))) as cap,
    upper(substr(s.part, 1, 3)) = 'BIL' and not contains(lower(s.part), 'cc')
      and exists (select 1 from feed_rules r
                  where r.kind = 'destock' and contains(lower(s.part), lower(r.marker))) as destocked
  from stacked s
)
select trim(part, ' ') as part, cast(qty as double) as qty_before, rid as rule_id, cap,
       cap as qty_after, origin
from c where not destocked and rid is not null and qty > cap
"""

BLOCKED_ASSEMBLIES = FEED_STAGES + """
select part, base_part,
       (select min(r.rule_id) from feed_rules r
        where r.kind = 'block' and contains(lower(avail.part), lower(r.marker))) as rule_id,
       cast(least(base_qty, slot_1, slot_2, slot_3) as double) as unblocked_qty
from avail
where exists (select 1 from feed_rules r
              where r.kind = 'block' and contains(lower(avail.part), lower(r.marker)))
"""

REJECTED_LISTINGS = """
select listing_id, listing_key, product_line,
       case when listing_key is null then 'null_key'
            when contains(listing_key, ' ') then 'several_tokens'
            else 'not_single_unit' end as reason
from listing_sets
where listing_key is null or contains(listing_key, ' ') or not ends_with(listing_key, '.1')
"""

ORPHAN_STOCK_ITEMS = ACTIVE_RAW + """
, p as (select distinct part from product_details where part is not null),
o as (
  select * from a
  where lower(strip_accents(name)) not in (select lower(strip_accents(part)) from p)
),
km as (
  select distinct o.name from o join p
    on lower(strip_accents(replace(replace(o.name, '-', ''), ' ', '')))
     = lower(strip_accents(replace(replace(p.part, '-', ''), ' ', '')))
)
select o.name, count(*) as stock_rows, sum(qty) as total_qty,
       count(distinct case when location_id <> '' then location_id end) as locations,
       bool_or(km.name is not null) as key_match
from o left join km on o.name = km.name
group by o.name
"""

DUPLICATE_STOCK_ROWS = """
select name, location_id, sublocation, serial, quantity_available, is_active, last_modified,
       fetched_at, count(*) as copies
from stock_levels group by all having count(*) >= 2
"""

BOM_MISSING_COMPONENTS = """
with u as (
  select base_part, 'component_1' as bom_role, component_1 as component from kit_boms
  union all select base_part, 'component_2', component_2 from kit_boms
  union all select base_part, 'component_3', component_3 from kit_boms
  union all select base_part, 'backup_1', backup_1 from kit_boms
  union all select base_part, 'backup_2', backup_2 from kit_boms
)
select base_part, bom_role, component, count(*) as kit_rows
from u
where component is not null and component <> ''
  and lower(strip_accents(component)) not in (
    select lower(strip_accents(part)) from product_details where part is not null)
group by all
"""

NEGATIVE_STOCK_REPORT = ACTIVE_RAW + """
select name, count(*) filter (where qty < 0) as negative_rows,
       sum(qty) filter (where qty < 0) as negative_qty, sum(qty) as total_qty,
       count(distinct location_id) filter (where qty < 0) as locations
from a group by name having count(*) filter (where qty < 0) > 0
"""

STOCK_BY_LOCATION = """
select location_id, count(*) as stock_rows, count(*) filter (where is_active > 0) as active_rows,
       count(distinct name) as items,
       coalesce(sum(coalesce(quantity_available, 0.0)) filter (where is_active > 0), 0.0) as total_qty,
       count(*) filter (where is_active > 0 and quantity_available < 0) as negative_rows
from stock_levels group by location_id
"""

STOCK_TOTALS_PER_PART = """
with a as (
  select coalesce(name, '') as item, coalesce(location_id, '') as location,
         coalesce(quantity_available, 0.0) as qty
  from stock_levels where is_active > 0
)
select min(item) as name, count(*) as stock_rows,
       count(distinct case when location <> '' then location end) as locations,
       min(qty) as min_qty, max(qty) as max_qty, sum(qty) as sum_qty
from a group by lower(strip_accents(item))
"""

FEED_SUMMARY_BY_PRODUCT_LINE = FEED_STAGES + """
, f as (select listing_id, qty from picked where rn = 1),
pl as (select listing_id, min(product_line) as product_line from eligible group by listing_id)
select pl.product_line, count(*) as listings, count(*) filter (where f.qty = 0) as zero_listings,
       count(*) filter (where f.qty > 0) as positive_listings, sum(f.qty) as total_qty
from f left join pl on f.listing_id is not distinct from pl.listing_id
group by pl.product_line
"""

LISTING_KEY_TOKENS = r"""
with k as (
  select listing_id, listing_key, list_filter(string_split(listing_key, ' '), lambda x: x <> '') as toks
  from listing_sets where listing_key is not null
),
t as (
  select listing_id, listing_key, i as token_no, toks[i] as token
  from k, unnest(range(1, len(toks) + 1)) as r(i)
)
select listing_id, listing_key, cast(token_no as integer) as token_no, token,
       case when contains(token, '.') then regexp_extract(token, '^(.*)\.[^.]*$', 1)
            else token end as part,
       case when regexp_matches(token, '\.[0-9]+$')
            then try_cast(regexp_extract(token, '\.([0-9]+)$', 1) as bigint) end as unit_count
from t
"""

BUNDLE_LISTING_AVAILABILITY = FEED_STAGES + r"""
, k as (
  select distinct listing_id, listing_key,
         list_filter(string_split(listing_key, ' '), lambda x: x <> '') as toks
  from listing_sets
  where listing_key is not null
    and not (not contains(listing_key, ' ') and ends_with(listing_key, '.1'))
),
t as (
  select listing_id, listing_key, toks[i] as token
  from k, unnest(range(1, len(toks) + 1)) as r(i)
),
tp as (
  select listing_id, listing_key,
         case when contains(token, '.') then regexp_extract(token, '^(.*)\.[^.]*$', 1)
              else token end as part,
         case when regexp_matches(token, '\.[0-9]+$')
              then try_cast(regexp_extract(token, '\.([0-9]+)$', 1) as bigint) end as unit_count
  from t
),
qp as (
  select d.part, coalesce(
    (select min(s.qty) from sellable s where s.origin = 'catalogue'
       and lower(strip_accents(s.part)) = lower(strip_accents(d.part))),
    (select min(s.qty) from sellable s where s.origin = 'assembly'
       and lower(strip_accents(s.part)) = lower(strip_accents(d.part))),
    0.0) as q
  from (select distinct part from tp) d
)
select tp.listing_id, tp.listing_key, cast(count(*) as integer) as tokens,
       cast(min(floor(qp.q / tp.unit_count)) as double) as qty
from tp join qp on tp.part = qp.part
group by tp.listing_id, tp.listing_key
having count(tp.unit_count) = count(*) and min(tp.unit_count) >= 1
"""

LIMITING = FEED_STAGES + """
, lim as (
  select part, base_part, buildable_qty,
    case when exists (select 1 from feed_rules r
                      where r.kind = 'block' and contains(lower(avail.part), lower(r.marker)))
           then 'blocked'
         when base_qty = buildable_qty then 'base'
         when slot_1 = buildable_qty then 'slot_1'
         when slot_2 = buildable_qty then 'slot_2'
         when slot_3 = buildable_qty then 'slot_3' end as limiting,
    component_1, component_2, component_3
  from avail
),
lim2 as (
  select part, base_part, buildable_qty, limiting,
    case limiting when 'base' then base_part when 'slot_1' then component_1
                  when 'slot_2' then component_2 when 'slot_3' then component_3 end
      as limiting_name
  from lim
)
"""

LIMITING_COMPONENT = LIMITING + """
select part, base_part, cast(buildable_qty as double) as buildable_qty, limiting, limiting_name
from lim2
"""

COMPONENT_SHORTAGE_REPORT = LIMITING + """
select min(limiting_name) as component, count(*) as kits,
       cast(min(buildable_qty) as double) as min_buildable,
       coalesce(any_value(cs.qty), 0.0) as stock
from lim2 left join cat_stock cs on cs.k = lower(strip_accents(lim2.limiting_name))
where limiting in ('slot_1', 'slot_2', 'slot_3') and limiting_name is not null
group by lower(strip_accents(limiting_name))
"""

OVERSELL_EXPOSURE = FEED_STAGES + """
, g as (
  select lower(strip_accents(base_part)) as k, min(base_part) as base_part,
         count(*) as kit_rows, sum(buildable_qty) as offered_kits
  from avail where base_part <> '' group by 1
)
select g.base_part, coalesce(cs.qty, 0.0) as base_qty, g.kit_rows,
       cast(g.offered_kits as double) as offered_kits,
       cast(greatest(g.offered_kits - greatest(coalesce(cs.qty, 0.0), 0.0), 0.0) as double) as excess
from g left join cat_stock cs on cs.k = g.k
"""

COMPONENT_DEMAND_FOR_FEED = FEED_STAGES + """
, d as (
  select component_1 as component, buildable_qty * need_1 as demand, need_1 as need
  from avail where buildable_qty > 0
  union all select component_2, buildable_qty * need_2, need_2 from avail where buildable_qty > 0
  union all select component_3, buildable_qty * need_3, need_3 from avail where buildable_qty > 0
),
g as (
  select lower(strip_accents(component)) as k, min(component) as component, count(*) as kits,
         sum(demand) as units_needed
  from d where component is not null and component <> '' and need > 0 group by 1
)
select g.component, g.kits, cast(g.units_needed as double) as units_needed,
       coalesce(cs.qty, 0.0) as stock,
       cast(greatest(g.units_needed - coalesce(cs.qty, 0.0), 0.0) as double) as shortfall
from g left join cat_stock cs on cs.k = g.k
"""

KIT_COMPONENT_USAGE = """
with u as (
  select base_part, component_1 as c, need_1 as need, 1 as prim from kit_boms
  union all select base_part, component_2, need_2, 1 from kit_boms
  union all select base_part, component_3, need_3, 1 from kit_boms
  union all select base_part, backup_1, null, 0 from kit_boms
  union all select base_part, backup_2, null, 0 from kit_boms
)
select min(c) as component, count(distinct lower(strip_accents(base_part))) as base_parts,
       count(*) filter (where prim = 1) as primary_uses,
       count(*) filter (where prim = 0) as backup_uses,
       coalesce(sum(need) filter (where prim = 1), 0.0) as total_need
from u where c is not null and c <> '' group by lower(strip_accents(c))
"""

CATALOGUE_NAME_COLLISIONS = """
with per as (
  select part, count(*) as product_rows from product_details where part is not null group by part
),
cls as (
  select lower(strip_accents(part)) as k, min(part) as group_key, count(*) as spellings
  from per group by 1 having count(*) >= 2
)
select per.part, cls.group_key, cls.spellings, per.product_rows
from per join cls on lower(strip_accents(per.part)) = cls.k
"""

PART_KEY_COLLISIONS = """
with p as (
  select distinct part, replace(replace(part, '-', ''), ' ', '') as part_key
  from product_details where part is not null
),
s as (select part_key, count(*) as n from p group by 1 having count(*) >= 2)
select p.part_key, p.part, s.n as n_parts from p join s using (part_key)
"""

LATE_STOCK_ROWS = """
select *, (epoch_us(fetched_at) - epoch_us(last_modified)) / 3600000000.0 as lateness_hours
from stock_levels
where last_modified is null
   or (epoch_us(fetched_at) - epoch_us(last_modified)) / 3600000000.0 > 24
"""

CONFORM_STOCK_LEVELS = """
select substr(name, 1, 150) as item, substr(location_id, 1, 25) as location,
       cast(quantity_available as float) as qty, is_active
from stock_levels
"""
