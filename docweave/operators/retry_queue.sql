-- Existing films whose latest bulk attempt, by (sent_at, reply_id, item position), failed.
with readable as (
    select reply_id, run_id, sent_at, body from bulk_replies
    where json_valid(body) and json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'
), items as (
    select reply_id, run_id, sent_at,
           generate_subscripts(json_extract(body, '$.items[*]'), 1) - 1 as item_no,
           unnest(json_extract(body, '$.items[*]')) as item
    from readable
), attempts as (
    select json_extract_string(item, '$.index._id') as doc_id, reply_id, run_id, sent_at, item_no,
           cast(json_extract(item, '$.index.status') as integer) as status,
           json_extract_string(item, '$.index.error.type') as error_type,
           coalesce(json_type(item, '$.index.error') <> 'NULL', false) as failed,
           row_number() over (partition by json_extract_string(item, '$.index._id')
                              order by sent_at desc, reply_id desc, item_no desc) as rn
    from items
)
select doc_id, status as last_status, error_type as last_error_type, sent_at as last_sent_at,
       run_id as last_run_id, coalesce(status in (429, 503), false) as retryable
from attempts
where rn = 1 and failed and doc_id is not null and doc_id in (select id from filmwork)
