-- Per changed person and genre: its bridge rows and the distinct existing films among them.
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
)
select 'person' as source, p.id,
       (select count(*) from persons_filmworks pf where pf.person_id = p.id) as links,
       (select count(distinct pf.filmwork_id) from persons_filmworks pf
        where pf.person_id = p.id and pf.filmwork_id in (select id from filmwork)) as films
from person p where p.updated_at >= (select watermark from offsets where source = 'person')
union all
select 'genre', g.id,
       (select count(*) from genres_filmworks gf where gf.genre_id = g.id),
       (select count(distinct gf.filmwork_id) from genres_filmworks gf
        where gf.genre_id = g.id and gf.filmwork_id in (select id from filmwork))
from genre g where g.updated_at >= (select watermark from offsets where source = 'genre')
