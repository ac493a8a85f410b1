-- Rows an incremental run needs: affected films, their links, what these name, and changed rows.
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
affected as (
    select id from filmwork where updated_at >= (select watermark from offsets where source = 'filmwork')
    union
    select pf.filmwork_id from persons_filmworks pf join person p on p.id = pf.person_id
    where p.updated_at >= (select watermark from offsets where source = 'person')
    union
    select gf.filmwork_id from genres_filmworks gf join genre g on g.id = gf.genre_id
    where g.updated_at >= (select watermark from offsets where source = 'genre')
),
films as (select * from filmwork where id in (select id from affected)),
credits as (select * from persons_filmworks where filmwork_id in (select id from films)),
tags as (select * from genres_filmworks where filmwork_id in (select id from films))
select 'filmwork' as "table", count(*) as "rows" from films
union all
select 'person', count(*) from person
where id in (select person_id from credits)
   or updated_at >= (select watermark from offsets where source = 'person')
union all
select 'genre', count(*) from genre
where id in (select genre_id from tags)
   or updated_at >= (select watermark from offsets where source = 'genre')
union all
select 'career', count(*) from career where id in (select role_id from credits where role_id is not null)
union all
select 'persons_filmworks', count(*) from credits
union all
select 'genres_filmworks', count(*) from tags
