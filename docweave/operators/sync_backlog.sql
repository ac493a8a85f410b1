-- Per source: pending changes, their range, rows with no stamp, and all rows.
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
rows_ as (
    select 'filmwork' as source, updated_at from filmwork
    union all select 'person', updated_at from person
    union all select 'genre', updated_at from genre
)
select o.source, o.watermark as "offset",
       count(*) filter (where r.updated_at >= o.watermark) as pending,
       min(r.updated_at) filter (where r.updated_at >= o.watermark) as oldest,
       max(r.updated_at) filter (where r.updated_at >= o.watermark) as newest,
       count(*) filter (where r.updated_at is null) as undetectable,
       count(*) as total
from offsets o join rows_ r on r.source = o.source
group by o.source, o.watermark
