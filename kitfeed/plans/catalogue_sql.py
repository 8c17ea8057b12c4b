"""Independent SQL statements of the catalogue and BOM jobs, for checking them.

DuckDB queries over views named after the source tables, like those of ``feed_sql``.
"""

from kitfeed.plans.feed_sql import feed_stages
from kitfeed.plans.variant_sql import BOM_EXPORT_INGEST, STOCK_STATE

COLLATED_PRODUCT_DETAILS = """
select *, case when part is null then 0
               else count(*) over (partition by lower(strip_accents(part))) end as same_part
from product_details
"""

CURRENT_CATALOGUE = r"""
select part, cost, cost_value, category, description, last_modified
from (
  select *, row_number() over (
    partition by lower(strip_accents(part))
    order by last_modified desc, cost_value desc nulls last, part nulls first, cost nulls first,
             category nulls first, description nulls first) as rn
  from (select *, case when cost is not null then coalesce(try_cast(nullif(regexp_extract(cost,
               '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '') as double), 0.0) end as cost_value
        from product_details where part is not null)
) where rn = 1
"""

INVENTORY_VALUATION = f"""
select location_id, category, count(*) as records, sum(q) as units,
       sum(case when cost_value > 0 then q * cost_value else 0 end) as stock_value,
       sum(case when cost_value > 0 then 0 else q end) as uncosted_units
from (select *, coalesce(quantity_available, 0) as q from ({STOCK_STATE}) where is_active > 0) s
left join ({CURRENT_CATALOGUE}) c on lower(strip_accents(s.name)) = lower(strip_accents(c.part))
group by location_id, category
"""

KIT_COST_ROLLUP = f"""
with cat as (select lower(strip_accents(part)) as k, cost_value from ({CURRENT_CATALOGUE}) where cost_value > 0),
parts as (
  select b.*, c0.cost_value as v0, c1.cost_value as v1, c2.cost_value as v2, c3.cost_value as v3,
         coalesce(component_1 <> '' and need_1 > 0, false) as u1,
         coalesce(component_2 <> '' and need_2 > 0, false) as u2,
         coalesce(component_3 <> '' and need_3 > 0, false) as u3
  from (select distinct * from kit_boms where base_part is not null) b
  left join cat c0 on c0.k = lower(strip_accents(base_part))
  left join cat c1 on c1.k = lower(strip_accents(component_1))
  left join cat c2 on c2.k = lower(strip_accents(component_2))
  left join cat c3 on c3.k = lower(strip_accents(component_3))
),
sums as (
  select base_part, kit_cost,
         coalesce(v0, 0) + case when u1 then coalesce(need_1 * v1, 0) else 0 end
           + case when u2 then coalesce(need_2 * v2, 0) else 0 end
           + case when u3 then coalesce(need_3 * v3, 0) else 0 end as parts_cost,
         (v0 is null)::int + (u1 and v1 is null)::int + (u2 and v2 is null)::int + (u3 and v3 is null)::int as missing_costs
  from parts
)
select *, case when missing_costs = 0 then kit_cost / parts_cost end as cost_ratio from sums
"""

_SMALLEST = "select part, base_part, min(buildable_qty) as qty from avail group by part, base_part"
_NEW_BOMS = feed_stages().replace("from kit_boms", f"from (select * exclude (file_name, line_no) from ({BOM_EXPORT_INGEST}))")

BOM_REVISION_IMPACT = f"""
select o.part, o.base_part, o.qty as old_qty, n.qty as new_qty
from ({feed_stages()} {_SMALLEST}) o join ({_NEW_BOMS} {_SMALLEST}) n on o.part = n.part
where o.qty <> n.qty
"""

LISTING_QUANTITY_REASONS = feed_stages() + """
, ruled as (
  select trim(s.part, ' ') as part, s.qty, s.origin,
    upper(substr(s.part, 1, 3)) = 'BIL' and not contains(lower(s.part), 'cc')
      and exists (select 1 from feed_rules r where r.kind = 'destock' and contains(lower(s.part), lower(r.marker))) as destocked,
    (select arg_min(r.cap, r.rule_id) from feed_rules r where r.kind = 'cap' and contains(lower(s.part), lower(r.marker))) as cap
  from stacked s
),
reasons as (
  select part, 0.0 as qty, origin, 1 as place, 'destocked' as reason, null as name from ruled where destocked
  union all
  select part, cap, origin, 2, 'capped', null from ruled where not destocked and qty > cap
  union all
  select trim(part, ' '), buildable_qty, 'assembly',
    case when blocked then 3 when base_qty = buildable_qty then 4 when slot_1 = buildable_qty then 5
         when slot_2 = buildable_qty then 6 else 7 end,
    case when blocked then 'blocked' when base_qty = buildable_qty then 'base' when slot_1 = buildable_qty then 'slot_1'
         when slot_2 = buildable_qty then 'slot_2' else 'slot_3' end,
    case when blocked then null when base_qty = buildable_qty then base_part when slot_1 = buildable_qty then component_1
         when slot_2 = buildable_qty then component_2 else component_3 end
  from (select *, exists (select 1 from feed_rules r where r.kind = 'block' and contains(lower(avail.part), lower(r.marker))) as blocked from avail)
),
chosen as (
  select distinct on (p.listing_id) p.listing_id, p.part, p.qty, p.origin, r.reason, r.name
  from (select * from picked where rn = 1) p
  left join reasons r on r.part = p.part and r.qty = p.qty and r.origin = p.origin
  order by p.listing_id, r.place, r.name nulls last
)
select listing_id, part, cast(qty as double) as qty,
  case when origin = 'none' then 'no_match' when reason is not null then reason
       when exists (select 1 from active a where lower(strip_accents(a.item)) = lower(strip_accents(chosen.part))) then 'stock'
       else 'no_record' end as reason,
  name as limiting_name
from chosen
"""
