"""Independent SQL statements of the feed stages, for checking the DataFrame plans.

Each constant is one DuckDB query over views named after the source tables
(stock_levels, product_details, listing_sets, kit_boms, feed_rules). They
state the same results directly, row by row, without the distinct-name
reductions the Spark plans use. Matching ignores case and accents through
lower(strip_accents(...)), which agrees with the Unicode collation on the
Latin names of this catalogue.
"""

# Active stock records from the live stock table.
ACTIVE_FROM_STOCK_LEVELS = """
  select coalesce(name, '') as item, coalesce(location_id, '') as location,
         coalesce(quantity_available, 0.0) as qty
  from stock_levels where is_active > 0
"""

# A sellable row is de-stocked when it contains a destock marker of feed_rules.
DESTOCK_BY_RULES = """exists (select 1 from feed_rules r where r.kind = 'destock'
                          and contains(lower(s.part), lower(r.marker)))"""

# The stages up to the per-listing candidates, as common table expressions.
# __ACTIVE__ is the query of active stock rows (item, location, qty), __AGG__
# how several records of a name combine (min or sum) and __DESTOCK__ the
# de-stock marker test on a stacked row s.
FEED_STAGES_TEMPLATE = r"""
with
active as (__ACTIVE__),
kept as (
  select * from product_details
  where part is not null
    and not (upper(substr(part, 1, 3)) = 'BIL' and contains(lower(part), 'cc'))
),
inv_min as (
  select lower(strip_accents(item)) as k, __AGG__(qty) as qty from active group by 1
),
cat_stock as (
  select kk.k, coalesce(m.qty, 0.0) as qty
  from (select distinct lower(strip_accents(part)) as k from kept) kk
  left join inv_min m on kk.k = m.k
),
catalogue as (
  select p.part, coalesce(m.qty, 0.0) as qty,
         case when p.cost is null then null
              else coalesce(try_cast(nullif(regexp_extract(p.cost,
                   '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '') as double), 0.0)
         end as cost,
         'catalogue' as origin
  from kept p left join inv_min m on lower(strip_accents(p.part)) = m.k
),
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
  select part,
         case when instr(part, '_') > 0 then substr(part, 1, instr(part, '_') - 1) else '' end
           as base_part
  from asm_parts
),
bom as (select distinct * from kit_boms),
acs as (
  select a.part, a.base_part, coalesce(b.kit_cost, 0.0) as kit_cost,
         coalesce(s0.qty, 0.0) as base_qty,
         b.component_1, b.need_1, coalesce(s1.qty, 0.0) as stock_1,
         b.component_2, b.need_2, coalesce(s2.qty, 0.0) as stock_2,
         b.component_3, b.need_3, coalesce(s3.qty, 0.0) as stock_3,
         b.backup_1, b.backup_need_1, coalesce(b1.qty, 0.0) as backup_stock_1,
         b.backup_2, b.backup_need_2, coalesce(b2.qty, 0.0) as backup_stock_2
  from asm a
  left join bom b on lower(strip_accents(a.base_part)) = lower(strip_accents(b.base_part))
  left join cat_stock s0 on lower(strip_accents(a.base_part)) = s0.k
  left join cat_stock s1 on lower(strip_accents(b.component_1)) = s1.k
  left join cat_stock s2 on lower(strip_accents(b.component_2)) = s2.k
  left join cat_stock s3 on lower(strip_accents(b.component_3)) = s3.k
  left join cat_stock b1 on lower(strip_accents(b.backup_1)) = b1.k
  left join cat_stock b2 on lower(strip_accents(b.backup_2)) = b2.k
),
slots as (
  select *,
    (case when need_1 > 0 then floor(stock_1 / need_1) else 999 end)
    + (case when lower(strip_accents(backup_1)) = lower(strip_accents(component_1)) then 0
            when backup_need_1 > 0 then floor(backup_stock_1 / backup_need_1) else 0 end)
      as slot_1,
    (case when need_2 > 0 then floor(stock_2 / need_2) else 999 end)
    + (case when lower(strip_accents(backup_2)) = lower(strip_accents(component_2)) then 0
            when backup_need_2 > 0 then floor(backup_stock_2 / backup_need_2) else 0 end)
      as slot_2,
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
  select part, qty, cost, replace(replace(part, '-', ''), ' ', '') as part_key, origin
  from catalogue
  union all
  select part, buildable_qty, kit_cost, replace(replace(part, '-', ''), ' ', ''), 'assembly'
  from avail
),
sellable as (
  select trim(s.part, ' ') as part,
    case when upper(substr(s.part, 1, 3)) = 'BIL' and not contains(lower(s.part), 'cc')
              and __DESTOCK__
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
"""



def feed_stages(active: str = ACTIVE_FROM_STOCK_LEVELS, agg: str = "min",
                destock: str = DESTOCK_BY_RULES) -> str:
    """The feed stages with another stock source, record combination or de-stock test."""
    return (FEED_STAGES_TEMPLATE.replace("__ACTIVE__", active).replace("__AGG__", agg)
            .replace("__DESTOCK__", destock))


FEED_STAGES = feed_stages()

FEED_SELECT = """
select listing_id, part, qty, 0.0 as escrow_qty from picked where rn = 1
"""

CHANNEL_STOCK_FEED = FEED_STAGES + """
select listing_id, part, qty, 0.0 as escrow_qty from picked where rn = 1
"""

LISTING_STOCK = FEED_STAGES + """
select listing_id, listing_key, part, qty from picked where rn = 1
"""

ACTIVE_INVENTORY = FEED_STAGES + "select item, location, qty from active"

PRODUCT_STOCK = FEED_STAGES + """
select p.part, a.item, coalesce(a.qty, 0.0) as qty, p.cost,
       replace(replace(p.part, '-', ''), ' ', '') as part_key
from kept p left join active a on lower(strip_accents(p.part)) = lower(strip_accents(a.item))
"""

PRODUCT_COST_VALUES = r"""
select part, cost,
       case when cost is null then null
            else coalesce(try_cast(nullif(regexp_extract(cost,
                 '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1), '') as double), 0.0)
       end as cost_value
from product_details
"""

ASSEMBLED_LISTINGS = FEED_STAGES + "select * from asm_lines"

DISTINCT_ASSEMBLY_PARTS = FEED_STAGES + "select part, base_part from asm"

ASSEMBLY_COMPONENT_STOCK = FEED_STAGES + "select * from acs"

ASSEMBLY_SLOT_CAPACITY = FEED_STAGES + """
, slot_rows as (
  select part, base_part, 1 as slot, component_1 as component, need_1 as need, stock_1 as stock,
         backup_1 as backup, backup_need_1 as backup_need, backup_stock_1 as backup_stock from acs
  union all
  select part, base_part, 2, component_2, need_2, stock_2, backup_2, backup_need_2,
         backup_stock_2 from acs
  union all
  select part, base_part, 3, component_3, need_3, stock_3, null, null, 0.0 from acs
), caps as (
  select *, (case when need > 0 then floor(stock / need) else 999 end) as primary_capacity,
         (case when slot = 3 then 0
               when lower(strip_accents(backup)) = lower(strip_accents(component)) then 0
               when backup_need > 0 then floor(backup_stock / backup_need) else 0 end)
           as backup_capacity
  from slot_rows
)
select part, base_part, slot, component, need, cast(primary_capacity as double) primary_capacity,
       backup, cast(backup_need as double) backup_need,
       cast(backup_capacity as double) backup_capacity,
       cast(primary_capacity + backup_capacity as double) as slot_capacity
from caps
"""

ASSEMBLY_AVAILABILITY = FEED_STAGES + """
select part, base_part, kit_cost, base_qty, cast(slot_1 as double) slot_1,
       cast(slot_2 as double) slot_2, cast(slot_3 as double) slot_3,
       cast(buildable_qty as double) buildable_qty
from avail
"""

STACKED_STOCK = FEED_STAGES + "select part, cast(qty as double) qty, cost, part_key, origin from stacked"

SELLABLE_STOCK = FEED_STAGES + """
select part, cast(qty as double) qty, cost, part_key, origin from sellable
"""

SINGLE_UNIT_LISTINGS = FEED_STAGES + "select * from eligible"

LISTING_CANDIDATES = FEED_STAGES + """
select listing_id, listing_key, part, cast(qty as double) qty, origin from cand
"""

MISSING_COST_AUDIT = FEED_STAGES + """
select part, cast(qty as double) qty, cost, part_key, origin from sellable where cost < 1
"""

FEED_PREVIEW = FEED_STAGES + """
select listing_id, part, qty, 0.0 as escrow_qty from picked where rn = 1
order by listing_id nulls first limit 1000
"""

SORTED_SELLABLE_STOCK = FEED_STAGES + """
select part, cast(qty as double) qty, cost, part_key, origin from sellable
order by lower(strip_accents(part)) collate en, part, qty, origin, cost nulls first
"""
