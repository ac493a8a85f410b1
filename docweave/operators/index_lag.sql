-- Current stored documents of existing films indexed before the film's last change.
with snap as (
    select doc_id, indexed_at from (
        select doc_id, indexed_at,
               row_number() over (partition by doc_id
                                  order by indexed_at desc nulls last, body desc nulls last) as rn
        from index_docs
    ) where rn = 1
)
select s.doc_id, s.indexed_at, f.updated_at,
       case when s.indexed_at is not null
            then cast(epoch_us(f.updated_at) - epoch_us(s.indexed_at) as bigint) end as lag_us
from snap s join filmwork f on f.id = s.doc_id
where f.updated_at is not null and (s.indexed_at is null or s.indexed_at < f.updated_at)
