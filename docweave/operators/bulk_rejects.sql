-- Failed items of readable bulk replies (a JSON object with an items array).
with readable as (
    select reply_id, run_id, body from bulk_replies
    where json_valid(body) and json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'
), items as (
    select reply_id, run_id, generate_subscripts(json_extract(body, '$.items[*]'), 1) - 1 as item_no,
           unnest(json_extract(body, '$.items[*]')) as item
    from readable
)
select reply_id, run_id, cast(item_no as integer) as item_no,
       json_extract_string(item, '$.index._id') as doc_id,
       cast(json_extract(item, '$.index.status') as integer) as status,
       json_extract_string(item, '$.index.error.type') as error_type,
       json_extract_string(item, '$.index.error.reason') as reason
from items
where json_type(item, '$.index.error') is not null and json_type(item, '$.index.error') <> 'NULL'
