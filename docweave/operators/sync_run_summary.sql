-- Per source: offset, changed rows, films reached, films that exist, watermark to commit.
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
reached as (
    select distinct 'filmwork' as source, id as film from changed where source = 'filmwork'
    union
    select 'person', pf.filmwork_id from changed c join persons_filmworks pf on pf.person_id = c.id
    where c.source = 'person'
    union
    select 'genre', gf.filmwork_id from changed c join genres_filmworks gf on gf.genre_id = c.id
    where c.source = 'genre'
)
select o.source, o.watermark as "offset",
       (select count(*) from changed c where c.source = o.source) as changed,
       (select count(*) from reached r where r.source = o.source) as reached,
       (select count(*) from reached r where r.source = o.source
          and r.film in (select id from filmwork)) as written,
       greatest(o.watermark, coalesce((select max(updated_at) from changed c
                                       where c.source = o.source), o.watermark)) as new_watermark
from offsets o
