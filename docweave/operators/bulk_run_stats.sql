-- Per run: replies, unreadable replies, flagged replies, items, failures, documents, time spent.
with parsed as (
    select run_id, body,
           case when json_valid(body) then json_type(body) = 'OBJECT'
                     and json_type(body, '$.items') = 'ARRAY' else false end as readable
    from bulk_replies
), items as (
    select run_id, unnest(json_extract(body, '$.items[*]')) as item from parsed where readable
), per_item as (
    select run_id, count(*) as items,
           count(*) filter (where json_type(item, '$.index.error') is not null
                              and json_type(item, '$.index.error') <> 'NULL') as failed,
           count(distinct json_extract_string(item, '$.index._id')) as documents
    from items group by run_id
)
select p.run_id, count(*) as replies, count(*) filter (where not readable) as unreadable,
       count(*) filter (where (case when readable then json_extract(body, '$.errors') end) = 'true') as flagged,
       coalesce(any_value(i.items), 0) as items, coalesce(any_value(i.failed), 0) as failed,
       coalesce(any_value(i.documents), 0) as documents,
       cast(coalesce(sum(case when readable then cast(json_extract(body, '$.took') as bigint) end), 0) as bigint) as took_ms
from parsed p left join per_item i on i.run_id = p.run_id
group by p.run_id
