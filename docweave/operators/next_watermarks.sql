-- State rows the next run commits: greater of offset and latest change; run id one past the last.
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
    select 'filmwork' as source, updated_at from filmwork
    where updated_at >= (select watermark from offsets where source = 'filmwork')
    union all
    select 'person', updated_at from person
    where updated_at >= (select watermark from offsets where source = 'person')
    union all
    select 'genre', updated_at from genre
    where updated_at >= (select watermark from offsets where source = 'genre')
)
select coalesce((select max(run_id) from sync_state), 0) + 1 as run_id, o.source,
       greatest(o.watermark, coalesce(max(c.updated_at), o.watermark)) as watermark
from offsets o left join changed c on c.source = o.source
group by o.source, o.watermark
