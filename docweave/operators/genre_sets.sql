-- Per film, the distinct genre names as stored, binary-sorted; NULL when none.
select f.id, g.genres from filmwork f left join (
    select gf.filmwork_id, list_sort(list(distinct ge.name)) as genres
    from genres_filmworks gf join genre ge on ge.id = gf.genre_id
    where ge.name is not null group by gf.filmwork_id
) g on g.filmwork_id = f.id
