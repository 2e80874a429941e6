"""Record linkage of dwellings to certificates by address and attributes, without using the certificate ID.

Street spellings are first canonicalised, and certificates are grouped into homes, each tagged with its
earliest certificate. A dwelling is then matched to a home through any of that home's certificates.

A blocking rule is a set of fields that must agree; each rule tolerates a different kind of data error. Every
certificate that shares a block with a dwelling and could reach odds above 1 is scored field by field,
following Fellegi and Sunter (1969). Records with identical attributes are scored once, and candidate
pairs for an address with very many homes are distributed across tasks.

A *site* is a postcode and a house number. Most blocking keys only pair records within a site, so records are
shuffled once by site and those keys are generated afterwards. Only hot (skewed) sites are shuffled by blocking key.
"""

import operator
from datetime import date
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthplan.functions.text import folded, tidied
from hearthplan.loading.cleaning import convert_types, deduplicate_portal
from hearthplan.models.features import PLAUSIBLE_YEARS, plausible
from hearthplan.operators.graphs import connected_components
from hearthplan.operators.skew import hot_key_filter, salted_join, lookup_join
from hearthplan.schema import (
    AREA,
    BUILDING_TYPE,
    ADDRESS_COMPLEMENT,
    ID,
    ISSUE_DATE,
    POSTCODE,
    STREET,
    YEAR_BUILT,
)
from hearthplan.session import overridden, get_shuffle_partitions
from hearthplan.sources.scratch import materialize

# Common abbreviations in French addresses.
ABBREVIATIONS = {
    "all": "allee",
    "app": "appartement",
    "appt": "appartement",
    "av": "avenue",
    "ave": "avenue",
    "bat": "batiment",
    "bd": "boulevard",
    "bld": "boulevard",
    "ch": "chemin",
    "che": "chemin",
    "esc": "escalier",
    "etg": "etage",
    "imp": "impasse",
    "pl": "place",
    "pte": "porte",
    "r": "rue",
    "rte": "route",
    "sq": "square",
    "st": "saint",
    "ste": "sainte",
}

# Fields that must agree under each blocking rule. Inline comments list the fields that may be wrong or missing.
_WITHIN_SITE_BLOCKING_RULES = [
    ("door",),  # street name, year or area
    ("address",),  # door, or door and year
    ("year",),  # street name and door
]
_CROSS_SITE_BLOCKING_RULES = [
    ("number", "street", "door"),  # postcode
    ("postcode", "year", "door"),  # the whole street address
]

# (agreement, disagreement) weights per field, in log odds. A missing field contributes zero.
# ``_explode_blocking_keys`` assumes nothing outweighs a door mismatch or, if a door is missing, a large area difference.
_MATCH_WEIGHTS = {
    "postcode": (4.0, -4.0),
    "number": (4.0, -7.0),
    "door": (3.0, -12.0),
    "kind": (0.5, -4.0),
    "year": (3.0, -5.0),
}
# Weights by edit distance between street names; -1 means a distance greater than two.
_STREET_MATCH_WEIGHTS = {0: 6.0, 1: 5.0, 2: 2.0, -1: -7.0}
# Weights for an area difference within the tolerance, within twice the tolerance, and beyond that.
_AREA_MATCH_WEIGHTS = (3.0, -1.0, -4.5)
# Prior log odds that two records describe the same home.
_PRIOR_LOG_ODDS = -13.0
# A certificate whose odds trail the best match by more than this factor is not treated as the same home.
_NEGLIGIBLE_MATCH_GAP = 1000
# Maximum relative difference between two area measurements of the same home.
_AREA_TOLERANCE = 0.04
# Number of buckets the area tolerance is divided into when grouping certificates into homes.
_AREA_STEPS = 8
# Number of records a task can still sort in memory after exploding them to one row per key.
_RECORDS_PER_TASK = 100_000


def link_dwellings(dwellings: DataFrame, portal: DataFrame) -> DataFrame:
    """Return the earliest matching certificate and the match confidence for each dwelling.

    ``known_dpe`` is the certificate the dwelling references, if it exists. It is included for validation
    only and is not used in matching.
    """
    certificates = _with_home_struct(
        convert_types(deduplicate_portal(portal)),
        STREET,
        ADDRESS_COMPLEMENT,
        POSTCODE,
        AREA,
    )
    issue_date = F.coalesce(ISSUE_DATE, F.lit(date.max)).alias("issued")
    dwelling_homes = _with_home_struct(
        dwellings, "adresse", "complement", "code_postal", "surface"
    )
    dwelling_homes = materialize(dwelling_homes.select("dwelling_id", ID, "home"))
    records = certificates.select(ID, "portal_row", issue_date, "home")
    records = materialize(
        records.unionByName(dwelling_homes.select("home"), allowMissingColumns=True)
    )
    unique_homes = materialize(_distinct_homes(_with_address_key(records)))
    certified_homes = _with_ambiguity_flag(
        materialize(
            _with_earliest_certificate(unique_homes.filter("n_certificates > 0"))
        )
    )

    matches = _select_best_matches(
        _find_candidate_pairs(unique_homes.filter("is_owned"), certified_homes)
    )
    known_ids = records.filter("portal_row IS NOT NULL").select(
        ID, F.col(ID).alias("known_dpe")
    )
    with_known_dpe = lookup_join(dwelling_homes, known_ids, [ID], "left")
    return lookup_join(with_known_dpe, matches, ["home"], "left").select(
        "dwelling_id", "matched_dpe", "confidence", "known_dpe"
    )


def _normalise_address(col_name: str) -> Column:
    expansions = F.create_map(
        *[F.lit(word) for pair in ABBREVIATIONS.items() for word in pair]
    )
    words = F.split(F.replace(folded(col_name), F.lit("œ"), F.lit("oe")), " ")
    return F.array_join(
        F.transform(words, lambda word: F.coalesce(expansions[word], word)), " "
    )


def _with_home_struct(
    records: DataFrame, street_col: str, door_col: str, postcode_col: str, area_col: str
) -> DataFrame:
    """Add a ``home`` struct holding the normalised fields used for matching."""
    normalised = records.withColumns(
        {
            "address_words": _normalise_address(street_col),
            "door_words": _normalise_address(door_col),
        }
    )
    text_fields = {
        "postcode": F.regexp_replace(postcode_col, "[^0-9]", ""),
        "number": F.regexp_extract("address_words", "^[0-9]*", 0),
        "street": F.regexp_replace("address_words", "^[0-9]+| ", ""),
        "door": F.col("door_words"),
        "kind": tidied(BUILDING_TYPE),
    }
    home = F.struct(
        *[F.nullif(text, F.lit("")).alias(name) for name, text in text_fields.items()],
        plausible(YEAR_BUILT, PLAUSIBLE_YEARS).alias("year"),
        F.log(area_col).alias("size"),
    )
    return normalised.withColumn("home", home)


def _key(*parts: Column) -> Column:
    """Return a hash of the parts, or null if any part is null."""
    return F.when(
        reduce(operator.and_, [part.isNotNull() for part in parts]), F.xxhash64(*parts)
    )


def _street_number(home: Column) -> Column:
    """Return the house number, or null if the street is unknown. Missing numbers become '' so they compare equal."""
    return F.when(home["street"].isNotNull(), F.coalesce(home["number"], F.lit("")))


def _site_key(home: Column) -> Column:
    return _key(home["postcode"], _street_number(home))


def _split_hot_sites(*tables: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split the tables into rows at non-skewed sites, co-partitioned by ``site``, and rows at hot sites, if any."""
    sites = reduce(DataFrame.union, [table.select("site") for table in tables])
    n_partitions = max(
        get_shuffle_partitions(sites.sparkSession), sites.count() // _RECORDS_PER_TASK
    )
    is_hot = hot_key_filter(sites, ["site"])
    if is_hot is None:
        return [table.repartition(n_partitions, "site") for table in tables], []
    return [
        table.filter(~is_hot).repartition(n_partitions, "site") for table in tables
    ], [table.filter(is_hot) for table in tables]


def _with_address_key(records: DataFrame) -> DataFrame:
    """Add ``address``, a key on postcode, number and street that tolerates typos in the street name.

    Two spellings are linked if deleting at most one character from each makes them equal (symmetric delete). This needs
    no pairwise comparison, so other streets cannot interfere. ``spelling`` is the key before linking and is never null.
    """
    home = F.col("home")

    def hash_address(street: Column) -> Column:
        return F.xxhash64(home["postcode"], _street_number(home), street)

    def hash_deletion_variant(position: Column) -> Column:
        return hash_address(F.overlay(home["street"], F.lit(""), position, 1))

    def build_edges(spellings: DataFrame) -> DataFrame:
        variant_keys = F.transform(
            F.sequence(F.lit(1), F.length(home["street"]) + 1), hash_deletion_variant
        )
        variants = spellings.distinct().select(
            "site",
            hash_address(home["street"]).alias("spelling"),
            F.explode(variant_keys),
        )
        # Window partitions stay small: a variant has at most one spelling per possible character insertion.
        min_spelling = F.min("spelling").over(Window.partitionBy("variant", "site"))
        return variants.toDF("site", "spelling", "variant").select(
            "spelling", min_spelling
        )

    has_site = _site_key(home).isNotNull()
    address_fields = F.struct("home.postcode", "home.number", "home.street").alias(
        "home"
    )
    regular_tables, hot_tables = _split_hot_sites(
        records.filter(has_site).select(_site_key(home).alias("site"), address_fields)
    )
    addresses = connected_components(
        reduce(DataFrame.union, map(build_edges, regular_tables + hot_tables))
    ).toDF("spelling", "address")
    records = records.withColumn(
        "spelling",
        F.when(has_site, hash_address(home["street"])).otherwise(F.xxhash64(home)),
    )
    joined = lookup_join(records, addresses, ["spelling"], "left")
    return joined.withColumn(
        "address", F.when(has_site, F.coalesce("address", "spelling"))
    )


def _distinct_homes(records: DataFrame) -> DataFrame:
    """Return one row per ``home`` with its address, ownership flag, certificate count and earliest certificate."""
    is_certificate = F.col("portal_row").isNotNull()
    aggregates = [
        F.bool_or(~is_certificate).alias("is_owned"),
        F.count("portal_row").alias("n_certificates"),
        F.min(F.when(is_certificate, F.struct("issued", "portal_row", ID))).alias(
            "earliest"
        ),
    ]
    # Including spelling does not change the groups, but reuses the address join's partitioning to avoid a shuffle.
    return (
        records.groupBy("spelling", "address", "home").agg(*aggregates).drop("spelling")
    )


def _with_earliest_certificate(certified_homes: DataFrame) -> DataFrame:
    """Add ``first``: the earliest certificate with the same address, door, kind and year, and a similar area."""
    home = F.col("home")
    attributes_json = F.to_json(
        F.struct("address", "home.door", "home.kind", "home.year")
    )
    place_key = F.xxhash64(
        attributes_json, F.when(F.col("address").isNull(), F.col("earliest.portal_row"))
    )
    area_bucket = F.floor(home["size"] / _AREA_TOLERANCE * _AREA_STEPS)
    bucketed = certified_homes.withColumns(
        {"place": place_key, "step": F.coalesce(area_bucket, F.lit(-(2**31)))}
    )
    # Each window partition has at most one row per area bucket, regardless of the number of certificates.
    area_window = (
        Window.partitionBy("place")
        .orderBy("step")
        .rangeBetween(-_AREA_STEPS, _AREA_STEPS)
    )
    bucket_stats = bucketed.groupBy("place", "step").agg(
        F.min("earliest").alias("first"), F.count("*").alias("n_similar")
    )
    earliest_by_bucket = bucket_stats.withColumns(
        {
            "first": F.min("first").over(area_window),
            "n_similar": F.sum("n_similar").over(area_window),
        }
    )
    joined = lookup_join(
        bucketed,
        earliest_by_bucket.filter("n_similar > 1").drop("n_similar"),
        ["place", "step"],
        "left",
    )
    return joined.withColumn("first", F.coalesce("first", "earliest")).drop("place")


def _with_ambiguity_flag(certified_homes: DataFrame) -> DataFrame:
    """Add ``fits_several``: true if a certificate has no door and multiple doors at its address have a similar area."""
    is_door_missing = F.col("home.door").isNull()
    doors = certified_homes.dropna(subset="address").groupBy("address", "step")
    doors = doors.agg(
        F.min("home.door").alias("least"), F.max("home.door").alias("greatest")
    )
    area_window = (
        Window.partitionBy("address")
        .orderBy("step")
        .rangeBetween(-_AREA_STEPS, _AREA_STEPS)
    )
    has_multiple_doors = (
        F.min("least").over(area_window) != F.max("greatest").over(area_window)
    ).alias("fits_several")
    ambiguous_buckets = doors.select("address", "step", has_multiple_doors).filter(
        "fits_several"
    )
    flagged = materialize(
        lookup_join(
            certified_homes.filter(is_door_missing),
            ambiguous_buckets,
            ["address", "step"],
            "left",
        )
    )
    return flagged.unionByName(
        certified_homes.filter(~is_door_missing), allowMissingColumns=True
    ).fillna(False, "fits_several")


def _explode_blocking_keys(rules: list[tuple[str, ...]], searching: bool) -> Column:
    """Generate one row per blocking key. ``searching`` is true for the dwelling side and false for certificates.

    Mismatched doors never reach odds above 1, and equal doors are covered by the rules that include the door. The other
    rules therefore only pair records where a door is missing, skipping those whose areas are too far apart to match.
    """
    home = F.col("home")
    area_bucket = F.floor(home["size"] / (2 * _AREA_TOLERANCE))
    wildcard, missing = F.lit("any"), F.lit("missing")
    if searching:
        door_keys = [F.when(home["door"].isNull(), wildcard).otherwise(missing)]
        area_keys = [
            F.when(area_bucket.isNull(), wildcard).otherwise(missing),
            area_bucket - 1,
            area_bucket,
            area_bucket + 1,
        ]
    else:
        door_keys = [wildcard, F.when(home["door"].isNull(), missing)]
        area_keys = [wildcard, F.when(area_bucket.isNull(), missing), area_bucket]

    keys = []
    for rule_index, rule in enumerate(rules):
        parts = [
            {"number": _street_number(home), "address": F.col("address")}.get(
                name, home[name]
            )
            for name in rule
        ]
        suffixes = [()] if "door" in rule else product(door_keys, area_keys)
        keys += [_key(F.lit(rule_index), *parts, *suffix) for suffix in suffixes]
    return F.explode(F.array_compact(F.array(*keys))).alias("block")


def _find_candidate_pairs(
    dwelling_homes: DataFrame, certified_homes: DataFrame
) -> DataFrame:
    """Pair each dwelling's attributes (``own``) with certificates that share a blocking key and have odds above 1."""
    own, home = F.col("own"), F.col("home")
    # Most certificates are already the earliest for their home; null out the duplicate to reduce shuffle size.
    earlier = F.nullif("first", "earliest").alias("earlier")
    certificates = certified_homes.select(
        "home", "address", "earliest", earlier, "n_certificates", "fits_several"
    )
    tables = [dwelling_homes.select("home", "address"), certificates]

    def add_blocking_keys(
        rules: list[tuple[str, ...]], dwellings: DataFrame, certificates: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        dwellings = dwellings.select(
            "*", _explode_blocking_keys(rules, searching=True)
        ).withColumnRenamed("home", "own")
        certificates = certificates.select(
            "*", _explode_blocking_keys(rules, searching=False)
        )
        # Force a sort-merge join: Spark would estimate the broadcast size from the row count before the explode.
        return dwellings.drop("address").hint("merge"), certificates.drop("address")

    # Pairs with the same site and door are already covered by the within-site rules.
    is_cross_site = F.coalesce(_site_key(own) != _site_key(home), F.lit(True))
    pairs = [
        salted_join(
            *add_blocking_keys(_CROSS_SITE_BLOCKING_RULES, *tables), ["block"]
        ).filter(is_cross_site)
    ]
    regular_tables, hot_tables = _split_hot_sites(
        *[
            table.dropna(subset="address").withColumn("site", _site_key(home))
            for table in tables
        ]
    )
    dwellings, certificates = add_blocking_keys(
        _WITHIN_SITE_BLOCKING_RULES, *regular_tables
    )
    pairs.append(dwellings.join(certificates, ["block", "site"]).drop("site"))
    if hot_tables:
        pairs.append(
            salted_join(
                *add_blocking_keys(_WITHIN_SITE_BLOCKING_RULES, *hot_tables),
                ["block", "site"],
            ).drop("site")
        )

    scored_pairs = (
        reduce(DataFrame.unionByName, pairs)
        .withColumns(
            {
                "odds": F.exp(_match_log_odds(own, home)),
                "first": F.coalesce("earlier", "earliest"),
            }
        )
        .withColumn("earliest", F.col("earliest").dropFields(ID))
        .filter("odds > 1")
        .select(
            "own",
            "odds",
            "home.door",
            "home.size",
            "earliest",
            "first",
            "n_certificates",
            "fits_several",
        )
    )
    # Prevent Spark from reshuffling by block when both sides are already co-partitioned by site.
    with overridden(
        dwelling_homes.sparkSession,
        "spark.sql.requireAllClusterKeysForCoPartition",
        "false",
    ):
        return materialize(scored_pairs)


def _match_log_odds(left: Column, right: Column) -> Column:
    """Return the log odds that two ``home`` structs describe the same home."""
    edit_distance = F.levenshtein(
        left["street"], right["street"], max(_STREET_MATCH_WEIGHTS)
    )
    area_diff = F.abs(left["size"] - right["size"]) / _AREA_TOLERANCE
    close_weight, loose_weight, far_weight = _AREA_MATCH_WEIGHTS
    weights = [
        F.when(area_diff <= 1, close_weight)
        .when(area_diff <= 2, loose_weight)
        .when(area_diff > 2, far_weight),
        F.create_map(
            *[F.lit(item) for pair in _STREET_MATCH_WEIGHTS.items() for item in pair]
        )[edit_distance],
    ]
    for name, (match_weight, mismatch_weight) in _MATCH_WEIGHTS.items():
        weights.append(
            F.when(left[name] == right[name], match_weight).when(
                left[name] != right[name], mismatch_weight
            )
        )
    return sum(map(F.zeroifnull, weights), F.lit(_PRIOR_LOG_ODDS))


def _select_best_matches(scored_pairs: DataFrame) -> DataFrame:
    """Return the earliest certificate of the best-matching home per ``own``. The runner-up home lowers the confidence.

    Ties are broken by closest area, then earliest certificate. The input may contain duplicate pairs.
    """
    best = F.col("best")
    odds = F.col("odds")
    size = F.col("size")
    area_diff = F.abs(size - F.col("own.size"))
    sort_key = F.struct(
        -odds, area_diff.isNull(), area_diff, "earliest", "odds", "door", "size"
    )
    best_matches = scored_pairs.groupBy("own").agg(F.min(sort_key).alias("best"))

    is_same_place = F.coalesce(
        F.col("door") == best["door"],
        F.abs(size - best["size"]) <= _AREA_TOLERANCE,
        F.lit(False),
    )
    # An area that also matches neighbouring units is not enough to assign a certificate to this door.
    is_ambiguous = F.col("fits_several") & (
        best["door"] == F.col("own.door")
    ).eqNullSafe(True)
    is_same_home = (
        is_same_place & ~is_ambiguous & (odds * _NEGLIGIBLE_MATCH_GAP >= best["odds"])
    )
    is_best = F.col("earliest") == best["earliest"]
    # Without a door or area, even certificates with identical attributes may belong to different homes.
    is_alternative = ~is_same_home & (~is_best | (F.col("n_certificates") > 1))
    runner_up_odds = F.zeroifnull(F.max(F.when(is_alternative, odds)))
    return (
        lookup_join(scored_pairs, best_matches, ["own"])
        .groupBy(F.col("own").alias("home"))
        .agg(
            F.min(F.when(is_same_home | is_best, F.col("first")))[ID].alias(
                "matched_dpe"
            ),
            (F.max(odds) / (1 + F.max(odds) + runner_up_odds)).alias("confidence"),
        )
    )
