-- Existing films an incremental run rebuilds, with the sources that reach them.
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
by_film as (
    select id from filmwork where updated_at >= (select watermark from offsets where source = 'filmwork')
),
by_person as (
    select distinct pf.filmwork_id as id from persons_filmworks pf join person p on p.id = pf.person_id
    where p.updated_at >= (select watermark from offsets where source = 'person')
),
by_genre as (
    select distinct gf.filmwork_id as id from genres_filmworks gf join genre g on g.id = gf.genre_id
    where g.updated_at >= (select watermark from offsets where source = 'genre')
)
select f.id,
       f.id in (select id from by_film) as by_film,
       f.id in (select id from by_person) as by_person,
       f.id in (select id from by_genre) as by_genre
from filmwork f
where f.id in (select id from by_film) or f.id in (select id from by_person)
   or f.id in (select id from by_genre)
