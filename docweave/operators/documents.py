"""Build nested film documents from the normalised catalogue.

The plan aggregates each bridge to one row per film *before* joining to the film
table, instead of joining all six tables and grouping the product: genres would
otherwise multiply credits. Each aggregate is a hash aggregate on ``filmwork_id``
with map-side partial aggregation (repeated links collapse before the shuffle), and
the film table joins the two aggregates on the same key, so the joins reuse that
partitioning. The small role and genre tables are broadcast after a row-count check
(:func:`~docweave.operators.partitioning.small_dimension`), so a role or genre
holding a large share of all links never concentrates in one reducer; the person
join is a shuffle join whose skewed partitions (placeholder people credited
throughout the catalogue) adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.document import (
    empty_to_null, lower_values, normalize_rating, person_names, person_objects, person_pair,
)
from docweave.operators.partitioning import small_dimension
from docweave.schemas import DOCUMENT_FIELDS

# Role names a document carries, matched exactly against career.name.
DOCUMENT_ROLES = ("actor", "writer", "director")

# The field of a person's document that lists the films of a role.
PERSON_FILMS = {"actor": "acted_in", "writer": "wrote", "director": "directed"}

# The longest value, in UTF-8 bytes, that the index can hold as one exact term.
MAX_TERM_BYTES = 32_766


def restrict(df: DataFrame, ids: DataFrame | None, key: str, id_col: str = "id") -> DataFrame:
    """Keep rows whose ``key`` is in ``ids`` (a semi-join, so ``ids`` is never duplicated)."""
    if ids is None:
        return df
    return df.join(ids.select(F.col(id_col).alias(key)), key, "left_semi")


def genre_sets(genres_filmworks: DataFrame, genre: DataFrame, film_ids: DataFrame | None = None
               ) -> DataFrame:
    """``(filmwork_id, genres)``: distinct non-NULL genre names per film, binary-sorted, as stored.

    Links to missing genres vanish in the inner join; repeated links and two ids with
    one name collapse in the set.
    """
    links = restrict(genres_filmworks.select("filmwork_id", "genre_id"), film_ids, "filmwork_id")
    names = small_dimension(
        genre.where(F.col("name").isNotNull()).select(F.col("id").alias("genre_id"), "name"))
    return (links.join(names, "genre_id")
            .groupBy("filmwork_id")
            .agg(F.array_sort(F.collect_set("name")).alias("genres")))


def role_links(persons_filmworks: DataFrame, career: DataFrame,
               roles: tuple[str, ...] | None = DOCUMENT_ROLES, film_ids: DataFrame | None = None
               ) -> DataFrame:
    """``(role_id, filmwork_id, person_id, role)`` for links whose career exists.

    With ``roles`` only careers named exactly one of them are kept; the filter runs on
    the small career table before the join, so other links never reach a shuffle.
    """
    links = restrict(persons_filmworks.select("filmwork_id", "person_id", "role_id"),
                     film_ids, "filmwork_id")
    careers = career.where(F.col("name").isNotNull())
    if roles is not None:
        careers = careers.where(F.col("name").isin(*roles))
    return links.join(small_dimension(
        careers.select(F.col("id").alias("role_id"), F.col("name").alias("role"))), "role_id")


def credits(persons_filmworks: DataFrame, person: DataFrame, career: DataFrame,
            roles: tuple[str, ...] | None = DOCUMENT_ROLES, film_ids: DataFrame | None = None
            ) -> DataFrame:
    """``(filmwork_id, role, person_id, full_name)`` for links whose career and person exist.

    ``roles`` is as in :func:`role_links`.
    """
    people = person.select(F.col("id").alias("person_id"), "full_name")
    return role_links(persons_filmworks, career, roles, film_ids).join(people, "person_id")


def role_sets(persons_filmworks: DataFrame, person: DataFrame, career: DataFrame,
              roles: tuple[str, ...] = DOCUMENT_ROLES, film_ids: DataFrame | None = None
              ) -> DataFrame:
    """One row per film with one array of distinct ``{id, full_name}`` per role, sorted by id.

    A single aggregation pivots all roles at once: each ``collect_set`` sees only the
    pairs of its own role (other rows give NULL, which sets ignore). Credits are shuffled
    as plain rows: sets begun before would hold one person each, and take more room.
    """
    c = credits(persons_filmworks, person, career, roles, film_ids).repartition("filmwork_id")
    pair = person_pair("person_id", "full_name")
    return (c.groupBy("filmwork_id")
            .agg(*[F.array_sort(F.collect_set(F.when(F.col("role") == r, pair))).alias(r)
                   for r in roles]))


def film_roles(persons_filmworks: DataFrame, person: DataFrame, career: DataFrame,
               filmwork: DataFrame) -> DataFrame:
    """``(filmwork_id, role, people)`` for every non-NULL career name, names unchanged.

    Careers sharing one name merge; only existing films and people appear.
    """
    c = credits(persons_filmworks, person, career, roles=None)
    c = c.join(filmwork.select(F.col("id").alias("filmwork_id")), "filmwork_id", "left_semi")
    pair = person_pair("person_id", "full_name")
    return (c.groupBy("filmwork_id", "role")
            .agg(F.array_sort(F.collect_set(pair)).alias("people")))


def build_documents(filmwork: DataFrame, person: DataFrame, genre: DataFrame, career: DataFrame,
                    persons_filmworks: DataFrame, genres_filmworks: DataFrame,
                    film_ids: DataFrame | None = None, legacy_names: bool = False) -> DataFrame:
    """One document per film (per film in ``film_ids`` when given).

    ``film_ids`` (a one-column ``id`` frame) is applied as a semi-join to the film
    table and to both bridges, so only affected rows are joined and aggregated.
    With ``legacy_names`` the writers and directors name lists repeat the actors'
    names, reproducing the older document format that some consumers still read.
    """
    films = restrict(filmwork.select("id", "title", "description", "rating"), film_ids, "id")
    g = genre_sets(genres_filmworks, genre, film_ids)
    r = role_sets(persons_filmworks, person, career, DOCUMENT_ROLES, film_ids)
    merged = (films
              .join(g.withColumnRenamed("filmwork_id", "id"), "id", "left")
              .join(r.withColumnRenamed("filmwork_id", "id"), "id", "left"))
    people = {role: person_objects(F.col(role)) for role in DOCUMENT_ROLES}
    names = {role: empty_to_null(person_names(people[role])) for role in DOCUMENT_ROLES}
    if legacy_names:
        names = {role: names["actor"] for role in DOCUMENT_ROLES}
    return merged.select(
        "id", "title", "description",
        normalize_rating("rating").alias("rating"),
        empty_to_null(lower_values(F.col("genres"))).alias("genres"),
        names["actor"].alias("actors_names"),
        names["writer"].alias("writers_names"),
        names["director"].alias("directors_names"),
        empty_to_null(people["actor"]).alias("actors"),
        empty_to_null(people["writer"]).alias("writers"),
        empty_to_null(people["director"]).alias("directors"),
    ).select(*DOCUMENT_FIELDS)


def documents_from(catalog, film_ids: DataFrame | None = None, legacy_names: bool = False
                   ) -> DataFrame:
    """:func:`build_documents` over the tables of a :class:`~docweave.sources.Catalog`.

    With ``film_ids`` the catalogue is asked only for these films and their links.
    """
    keys = {"filmwork": "id", "persons_filmworks": "filmwork_id", "genres_filmworks": "filmwork_id"}
    own = {name: catalog.table(name) if film_ids is None else catalog.having(name, key, film_ids.select("id"))
           for name, key in keys.items()}
    return build_documents(own["filmwork"], catalog.table("person"), catalog.table("genre"), catalog.table("career"),
                           own["persons_filmworks"], own["genres_filmworks"], legacy_names=legacy_names)


def person_documents(person: DataFrame, filmwork: DataFrame, career: DataFrame,
                     persons_filmworks: DataFrame) -> DataFrame:
    """One document per person, with the distinct films they acted in, wrote and directed.

    The credits of one person are gathered only as sets of films, built partly before the
    shuffle; the person table joins those sets, never single credits.
    """
    films = filmwork.select(F.col("id").alias("filmwork_id"), "title")
    film = F.struct(F.col("filmwork_id").alias("id"), "title")
    sets = (role_links(persons_filmworks, career).join(films, "filmwork_id")
            .groupBy(F.col("person_id").alias("id"))
            .agg(*[F.array_sort(F.collect_set(F.when(F.col("role") == role, film))).alias(name)
                   for role, name in PERSON_FILMS.items()]))
    return person.select("id", F.lower("full_name").alias("full_name")).join(sets, "id", "left").select(
        "id", "full_name", *[empty_to_null(F.col(name)).alias(name) for name in PERSON_FILMS.values()])


def refusal(max_bytes: int = MAX_TERM_BYTES) -> Column:
    """Why a document cannot be written; NULL if it can.

    ``no_id``: it could not be keyed. ``bad_rating``: the rating is not a finite number once
    stored in 32 bits. ``too_long``: a title, genre or person id, which the index holds as
    exact terms, has more than ``max_bytes`` bytes in UTF-8.
    """
    def long(value: Column) -> Column:
        return F.octet_length(value) > max_bytes

    too_long = long(F.col("title")) | F.exists("genres", long)
    for people in ("actors", "writers", "directors"):
        too_long |= F.exists(people, lambda p: long(p["id"]))
    stored = F.abs(F.col("rating").cast("float"))
    return (F.when(F.col("id").isNull(), "no_id")
            .when(F.isnan("rating") | (stored == float("inf")), "bad_rating")
            .when(too_long, "too_long"))
