-- The latest confirmed write of each document against the version the index holds.
with readable as (
    select reply_id, run_id, sent_at, unnest(json_extract(body, '$.items[*]')) as item
    from bulk_replies
    where case when json_valid(body) then json_type(body) = 'OBJECT'
               and json_type(body, '$.items') = 'ARRAY' else false end
), confirmed as (
    select json_extract_string(item, '$.index._id') as doc_id, sent_at, run_id, reply_id
    from readable
    where coalesce(json_type(item, '$.index.error'), 'NULL') = 'NULL'
), latest as (
    select * from confirmed where doc_id is not null
    qualify row_number() over (partition by doc_id order by sent_at desc, reply_id desc) = 1
), held as (
    select doc_id, max(indexed_at) as indexed_at from index_docs group by doc_id
)
select l.doc_id, l.sent_at as confirmed_at, l.run_id, h.indexed_at,
       case when h.doc_id is null then 'missing'
            when h.indexed_at is null or h.indexed_at < l.sent_at then 'older'
            else 'held' end as status
from latest l left join held h on h.doc_id = l.doc_id
