-- The 10 heaviest values of each bridge key column, with their share of the bridge's rows.
with counts as (
    select 'persons_filmworks' as bridge, 'person_id' as key, person_id as value, count(*) as links
    from persons_filmworks group by person_id
    union all
    select 'persons_filmworks', 'filmwork_id', filmwork_id, count(*)
    from persons_filmworks group by filmwork_id
    union all
    select 'genres_filmworks', 'genre_id', genre_id, count(*) from genres_filmworks group by genre_id
    union all
    select 'genres_filmworks', 'filmwork_id', filmwork_id, count(*)
    from genres_filmworks group by filmwork_id
), ranked as (
    select *, row_number() over (partition by bridge, key order by links desc, value) as rank
    from counts
)
select bridge, key, cast(rank as integer) as rank, value, links,
       links / (case bridge when 'persons_filmworks' then (select count(*) from persons_filmworks)
                            else (select count(*) from genres_filmworks) end) as share
from ranked where rank <= 10
