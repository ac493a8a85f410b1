-- Per source and batch of 100 ordered changes: size, existing films affected, last stamp.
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
batches as (
    select source, id, updated_at,
           (row_number() over (partition by source order by updated_at, id) - 1) // 100 + 1 as batch_no
    from changed
),
films as (
    select b.source, b.batch_no, b.id as film from batches b where b.source = 'filmwork'
    union all
    select b.source, b.batch_no, pf.filmwork_id from batches b
    join persons_filmworks pf on pf.person_id = b.id where b.source = 'person'
    union all
    select b.source, b.batch_no, gf.filmwork_id from batches b
    join genres_filmworks gf on gf.genre_id = b.id where b.source = 'genre'
)
select b.source, b.batch_no, count(*) as n_changes,
       coalesce((select count(distinct f.film) from films f
                 where f.source = b.source and f.batch_no = b.batch_no
                   and f.film in (select id from filmwork)), 0) as films,
       max(b.updated_at) as watermark
from batches b
group by b.source, b.batch_no
