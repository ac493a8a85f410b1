-- Stored ids with no film.
select doc_id, count(*) as versions, max(indexed_at) as last_indexed_at
from index_docs where doc_id not in (select id from filmwork)
group by doc_id
