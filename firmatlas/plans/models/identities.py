"""Entity resolution for partner records with masked ID numbers and inconsistently spelled names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    trim,
    when,
)

from firmatlas.catalog import PARTNERS
from firmatlas.functions.evaluation import evaluate_once
from firmatlas.functions.labels import FOREIGN_PARTNER, PERSONAL_PARTNER
from firmatlas.functions.text import fold, deletion_variant_hashes
from firmatlas.operators.components import connected_components
from firmatlas.operators.joins import skew_safe_join
from firmatlas.sources.registry import Registry
from firmatlas.sources.workspace import leaves_only_its_result, save

RAW_PARTNER_COLUMNS = (
    "cnpj_basico",
    "identificador_socio",
    "nome_do_socio",
    "cpf_cnpj_do_socio",
    "pais",
    "faixa_etaria",
)

# Portuguese name particles, which are often omitted in spelling variants.
NAME_PARTICLES = ("DE", "DA", "DO", "DAS", "DOS")
# Maximum total name length for a block's spellings to be collected and compared within a single row.
CHARS_PER_BATCH = 20_000


def _hash_id(text: Column) -> Column:
    return substring(sha2(text, 256), 1, 24)


def _extract_person_mentions(registry: Registry) -> DataFrame:
    """Return the distinct raw records of individual and foreign partners with their matching columns.

    ``name`` is the normalized name without particles, initials and numbers; ``number`` holds the
    unmasked digits. ``spelling`` combines the name with the number, or with the country for foreign
    partners, and is null if either part is missing. Spellings are compared within a ``block``: the
    number, or a foreign partner's country and company.
    """
    partner_type = col("identificador_socio")
    partners = registry.keyed(PARTNERS).filter(
        partner_type.isin(PERSONAL_PARTNER, FOREIGN_PARTNER)
    )
    mentions = partners.groupBy(*RAW_PARTNER_COLUMNS).agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period")
    )
    noise_pattern = rf"\b(?:{'|'.join(NAME_PARTICLES)}|[A-Z]|\w*[0-9]\w*)\b ?"
    cleaned_name = nullif(trim(regexp_replace("written", noise_pattern, "")), lit(""))
    digits = nullif(regexp_replace("cpf_cnpj_do_socio", "[^0-9]", ""), lit(""))
    country = when(partner_type == FOREIGN_PARTNER, concat(lit("country "), "pais"))
    # The spelling is repeated for every deletion key (one per character), so truncate long names and append a hash.
    truncated_name = expr(
        "if(length(name) > 200, concat(left(name, 200), md5(name)), name)"
    )
    return (
        mentions.withColumn("written", fold("nome_do_socio"))
        .withColumns(
            {
                "name": coalesce(cleaned_name, "written"),
                "number": when(partner_type == PERSONAL_PARTNER, digits),
            }
        )
        .withColumn(
            "spelling", concat(coalesce("number", country), lit("|"), truncated_name)
        )
        .withColumn(
            "block", coalesce("number", concat(country, lit(" in "), "cnpj_basico"))
        )
        .withColumn(
            "age",
            when(
                col("faixa_etaria").rlike(r"^[1-9]\z"), col("faixa_etaria").cast("int")
            ),
        )
    )


def _blocking_keys(spellings: DataFrame, variant_hashes: Column) -> DataFrame:
    exploded = spellings.select(
        "spelling", "root", "block", explode(variant_hashes).alias("form")
    )
    return exploded.select(
        "spelling", "root", concat_ws("~", "block", "form").alias("key")
    )


def _with_short_forms(spellings: DataFrame) -> DataFrame:
    """Add ``short_forms``: hashed variants of the first and last name, and of the name without trailing words."""
    df = spellings.withColumn("words", split("name", " "))
    df = df.withColumn("ends", expr("concat_ws(' ', words[0], element_at(words, -1))"))
    prefix_hashes = expr(
        "transform(sequence(2, size(words) - 1), n -> xxhash64(array_join(slice(words, 1, n), ' ')))"
    )
    short_forms = when(
        size("words") > 2, concat(deletion_variant_hashes("ends"), prefix_hashes)
    ).otherwise(array())
    return df.withColumn("short_forms", short_forms).drop("words", "ends")


def _filter_match_candidates(
    spellings: DataFrame, max_block_chars: int = CHARS_PER_BATCH
) -> DataFrame:
    """Drop spellings that share no variant with another spelling in their block and so cannot match.

    A name has more variants than characters, and most names in a block are unrelated. To limit
    shuffle volume, variants are generated after repartitioning by block. Blocks larger than
    ``max_block_chars`` pass through unfiltered and are distributed by the downstream key joins.
    """
    block_sizes = spellings.groupBy("block").agg(
        count("*").alias("count"), F.sum(length("name")).alias("letters")
    )
    block_sizes = block_sizes.filter("count > 1").select(
        "block", (col("letters") > max_block_chars).alias("is_crowded")
    )
    candidates = save(skew_safe_join(spellings, block_sizes, "block", "inner"))

    members = _with_short_forms(
        candidates.filter("NOT is_crowded").repartition("block")
    )
    variant_hashes = array_distinct(
        concat(deletion_variant_hashes("name"), "short_forms")
    ).alias("forms")
    blocks = members.groupBy("block").agg(
        collect_list(struct("spelling", "name", variant_hashes)).alias("members")
    )
    blocks = blocks.withColumn(
        "pooled", evaluate_once(sort_array(flatten("members.forms")))
    )
    blocks = blocks.withColumn(
        "shared",
        evaluate_once(expr("filter(pooled, (form, at) -> form = get(pooled, at + 1))")),
    )
    overlapping = blocks.selectExpr(
        "block",
        "inline(filter(members, member -> arrays_overlap(member.forms, shared)))",
    )
    return overlapping.select(spellings.columns).unionByName(
        candidates.filter("is_crowded").select(spellings.columns)
    )


def _cluster_typos(spellings: DataFrame) -> DataFrame:
    """Add a ``root`` cluster ID shared by spellings that are transitively linked by typos within a block."""
    keys = _blocking_keys(
        spellings.withColumn("root", col("spelling")), deletion_variant_hashes("name")
    )
    shared_keys = (
        keys.groupBy("key")
        .agg(F.min("spelling").alias("a"), F.max("spelling").alias("last"))
        .filter("a != last")
    )
    edges = (
        skew_safe_join(keys, shared_keys.drop("last"), "key", "inner")
        .selectExpr("a", "spelling AS b")
        .distinct()
    )
    joined = skew_safe_join(
        spellings, connected_components(edges), {"spelling": "node"}
    )
    return joined.withColumn("root", coalesce("root", "spelling"))


def _resolve_short_forms(spellings: DataFrame) -> DataFrame:
    """Map each ``root`` to a ``full`` name if it abbreviates exactly one name that is not itself a short form.

    The mapping only goes from short form to full name, so a short form cannot merge two people.
    """
    short_form_keys = _blocking_keys(_with_short_forms(spellings), col("short_forms"))
    name_keys = _blocking_keys(spellings, deletion_variant_hashes("name"))

    def match_full_names(candidate_keys: DataFrame) -> DataFrame:
        """Return the min and max full name matching each root; two distinct values are enough to detect ambiguity."""
        roots_by_key = candidate_keys.groupBy("key").agg(
            array(F.min("root"), F.max("root")).alias("owners")
        )
        matches = (
            skew_safe_join(name_keys, roots_by_key, "key", "inner")
            .select("root", explode("owners").alias("full"))
            .filter("root != full")
        )
        return matches.groupBy("root").agg(
            F.min("full").alias("full"), F.max("full").alias("rival")
        )

    full_name_keys = skew_safe_join(
        short_form_keys,
        save(match_full_names(short_form_keys).select("root")),
        "root",
        "anti",
    )
    # The longest name may end in a spurious word, so it also inherits the keys of the shorter names that resolve to it.
    inherited_keys = skew_safe_join(
        short_form_keys,
        save(match_full_names(full_name_keys).filter("full = rival")),
        "root",
        "inner",
    )
    combined_keys = full_name_keys.select("key", "root").unionByName(
        inherited_keys.selectExpr("key", "full AS root")
    )
    return match_full_names(combined_keys).filter("full = rival").drop("rival")


def _with_age_cluster(df: DataFrame) -> DataFrame:
    """Add ``generation``, which splits same-name records into runs of consecutive age bands.

    The value is the lowest band of the run. A row with no age band is assigned to the run if
    there is exactly one, and gets 0 otherwise.
    """
    age_bands = df.groupBy("root").agg(collect_set("age").alias("bands"))
    run_starts = age_bands.selectExpr(
        "root", "filter(bands, band -> NOT array_contains(bands, band - 1)) AS starts"
    )
    generation_sql = "if(size(starts) = 1, starts[0], coalesce(array_max(filter(starts, start -> start <= age)), 0))"
    return (
        skew_safe_join(df, run_starts, "root")
        .withColumn("generation", expr(generation_sql))
        .drop("starts")
    )


def _with_middle_name_group(df: DataFrame) -> DataFrame:
    """Add ``branch``: the middle initial if it conflicts with another initial or the full middle names, else empty."""
    df = df.withColumn("initial", regexp_substr("written", lit("(?<= )[A-Z](?= )")))
    middle_name_letters = regexp_extract_all("name", lit(" ([A-Z])[A-Z]*(?= )"))
    initials_by_root = df.select(
        "root", "initial", explode_outer(middle_name_letters).alias("letter")
    ).groupBy("root")
    initials_by_root = initials_by_root.agg(
        collect_set("initial").alias("initials"), collect_set("letter").alias("letters")
    )
    may_conflict = "size(initials) > 1 OR size(letters) > 0 AND name NOT LIKE '% % %'"
    branch = expr(
        f"if(({may_conflict}) AND NOT array_contains(letters, initial), initial, '')"
    )
    return (
        skew_safe_join(df, initials_by_root, "root")
        .withColumn("branch", branch)
        .drop("initial", "initials", "letters")
    )


def _assign_person_ids(complete_mentions: DataFrame) -> DataFrame:
    """Add ``person_id`` and the most frequent name, ``person_name``, to mentions with a non-null spelling."""
    spellings = save(
        _cluster_typos(
            save(
                _filter_match_candidates(
                    complete_mentions.select("spelling", "block", "name").distinct()
                )
            )
        )
    )
    roots = skew_safe_join(
        spellings.select("spelling", "root").distinct(),
        _resolve_short_forms(spellings),
        "root",
    )
    clustered = skew_safe_join(complete_mentions, roots, "spelling").withColumn(
        "root", coalesce("full", "root", "spelling")
    )
    clustered = save(
        _with_age_cluster(_with_middle_name_group(save(clustered.drop("full"))))
    )
    cluster_key = ["root", "branch", "generation"]

    name_variants = clustered.groupBy(*cluster_key, "written").agg(
        count("*").alias("uses"),
        F.min(struct("first_period", "spelling", "age")).alias("earliest"),
    )
    natural_key = expr(
        "concat_ws('|', min(earliest).spelling, string(min(earliest).age), nullif(branch, ''))"
    )
    persons = name_variants.groupBy(*cluster_key).agg(
        _hash_id(natural_key).alias("person_id"),
        expr("min(struct(-uses, written)).written AS person_name"),
    )
    return skew_safe_join(clustered, persons, cluster_key).withColumn(
        "matched_by", lit("identity")
    )


def _assign_person_ids_within_company(
    partial_mentions: DataFrame, resolved_mentions: DataFrame
) -> DataFrame:
    """Add ``person_id`` and ``person_name`` to mentions that have only a name or only a number.

    A mention is linked to a resolved person only if exactly one person in the same company matches.
    """
    match_keys = resolved_mentions.withColumn(
        "clue", expr("explode(array(name, concat('#', number)))")
    )
    candidates = match_keys.groupBy("cnpj_basico", "clue").agg(
        F.min("person_id").alias("person_id"),
        F.max("person_id").alias("rival"),
        F.min("person_name").alias("person_name"),
    )
    keyed_mentions = partial_mentions.withColumn(
        "clue", expr("coalesce(name, concat('#', number))")
    )
    return skew_safe_join(
        keyed_mentions, candidates.filter("person_id = rival"), ["cnpj_basico", "clue"]
    ).withColumns(
        {
            "matched_by": expr("if(person_id IS NULL, 'nothing', 'company')"),
            "person_id": coalesce(
                "person_id",
                _hash_id(expr("concat('company ', cnpj_basico, '|', clue)")),
            ),
            "person_name": coalesce("person_name", "written"),
        }
    )


@leaves_only_its_result
def partner_identity_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Assign one ``person_id`` to all partner records of the same person, across all months.

    Returns each distinct raw combination of company, name, number and age band, with the person's
    most frequent name.

    * Names with the same masked number match if they differ only by case, accents, particles or a
      typo. Other names with that number, and the same name with another number, are different people.
    * A name missing its middle or trailing words is merged with the full name if exactly one matches.
    * Middle initials that differ, or match none of the full name's middle words, indicate different people.
    * Same-name records with a gap between their age bands are different people; adjacent bands are
      treated as one person getting older.
    * A record missing the number or the name is linked to the only person in its company who matches
      the other field. Otherwise it gets an ID scoped to that company. If both are missing, its ID is null.
    * Foreign partners have no number and are identified by name and country. Their spellings are
      compared within each company.

    The ID is derived from the person's earliest spelling, so it is stable across later months unless
    new data merges two people. Names are matched through blocking keys, never by pairwise comparison.
    """
    mentions = save(_extract_person_mentions(Registry(spark, source)))
    resolved_mentions = save(
        _assign_person_ids(mentions.filter("spelling IS NOT NULL"))
    )
    partial_mentions = _assign_person_ids_within_company(
        mentions.filter("spelling IS NULL"), resolved_mentions
    )
    columns = (
        "person_id",
        "person_name",
        *RAW_PARTNER_COLUMNS,
        "first_period",
        "last_period",
        "matched_by",
    )
    return resolved_mentions.select(*columns).unionByName(
        partial_mentions.select(*columns)
    )
