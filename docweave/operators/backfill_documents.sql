-- Film documents written as one join of all six tables followed by one GROUP BY,
-- independent of the aggregate-then-join plan used on Spark.
-- DuckDB's lower() maps İ to plain i; the replace restores the Unicode default mapping.
with joined as (
    select f.id, f.title, f.description, f.rating,
           g.name as genre_name,
           c.name as role, p.id as person_id, p.full_name
    from filmwork f
    left join genres_filmworks gf on gf.filmwork_id = f.id
    left join genre g on g.id = gf.genre_id
    left join persons_filmworks pf on pf.filmwork_id = f.id
    left join career c on c.id = pf.role_id and c.name in ('actor', 'writer', 'director')
    left join person p on p.id = pf.person_id and c.id is not null
),
grouped as (
    select id, any_value(title) as title, any_value(description) as description,
           any_value(rating) as rating,
           list_sort(list(distinct genre_name) filter (where genre_name is not null)) as genres,
           list_sort(list(distinct {'id': person_id, 'full_name': full_name})
                     filter (where role = 'actor' and person_id is not null)) as actors,
           list_sort(list(distinct {'id': person_id, 'full_name': full_name})
                     filter (where role = 'writer' and person_id is not null)) as writers,
           list_sort(list(distinct {'id': person_id, 'full_name': full_name})
                     filter (where role = 'director' and person_id is not null)) as directors
    from joined
    group by id
),
shaped as (
    select id, title, description,
           case when rating = 0 then null else rating end as rating,
           case when len(genres) > 0
                then list_transform(genres, lambda x: lower(replace(x, 'İ', 'i̇'))) end as genres,
           case when len(actors) > 0 then list_transform(actors, lambda p: {'id': p.id,
                'full_name': lower(replace(p.full_name, 'İ', 'i̇'))}) end as actors,
           case when len(writers) > 0 then list_transform(writers, lambda p: {'id': p.id,
                'full_name': lower(replace(p.full_name, 'İ', 'i̇'))}) end as writers,
           case when len(directors) > 0 then list_transform(directors, lambda p: {'id': p.id,
                'full_name': lower(replace(p.full_name, 'İ', 'i̇'))}) end as directors
    from grouped
)
select id, title, description, rating, genres,
       case when len(list_filter(list_transform(actors, lambda p: p.full_name), lambda n: n is not null)) > 0
            then list_filter(list_transform(actors, lambda p: p.full_name), lambda n: n is not null) end
           as actors_names,
       case when len(list_filter(list_transform(writers, lambda p: p.full_name), lambda n: n is not null)) > 0
            then list_filter(list_transform(writers, lambda p: p.full_name), lambda n: n is not null) end
           as writers_names,
       case when len(list_filter(list_transform(directors, lambda p: p.full_name), lambda n: n is not null)) > 0
            then list_filter(list_transform(directors, lambda p: p.full_name), lambda n: n is not null) end
           as directors_names,
       actors, writers, directors
from shaped
