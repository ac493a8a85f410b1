-- Pending changes numbered per source in (updated_at, id) order, in batches of 100.
with offsets as (
    -- Per source, the watermark of the last saved non-NULL row: greatest
    -- (run_id, committed_at), ties to the greatest watermark; 1700-01-01 if none.
    select s.source, coalesce(w.watermark, timestamp '1700-01-01 00:00:00') as watermark, w.run_id
    from (values ('filmwork'), ('person'), ('genre')) s(source)
    left join (
        select source, watermark, run_id from (
            select source, watermark, run_id,
                   row_number() over (partition by source
                                      order by run_id desc, committed_at desc, watermark desc) as rn
            from sync_state
            where watermark is not null and source in ('filmwork', 'person', 'genre')
        ) where rn = 1
    ) w on w.source = s.source
),
changed as (
    select 'filmwork' as source, id, updated_at from filmwork
    where updated_at >= (select watermark from offsets where source = 'filmwork')
    union all
    select 'person', id, updated_at from person
    where updated_at >= (select watermark from offsets where source = 'person')
    union all
    select 'genre', id, updated_at from genre
    where updated_at >= (select watermark from offsets where source = 'genre')
),
numbered as (
    select source, id, updated_at,
           row_number() over (partition by source order by updated_at, id) as seq
    from changed
)
select source, id, updated_at, seq, (seq - 1) // 100 + 1 as batch_no from numbered
