-- Current stored version per id: latest indexed_at (NULL oldest), then greatest body (NULL lowest).
select doc_id, indexed_at, body from (
    select doc_id, indexed_at, body,
           row_number() over (partition by doc_id
                              order by indexed_at desc nulls last, body desc nulls last) as rn
    from index_docs
) where rn = 1
