"""Replaces personal data by keyed surrogates of the same type and format.

Found are e-mail and IP addresses, phone, card, bank account and national id
numbers, secrets, and names: whole ones after a title ("Mrs Ada Byron", "Herr Meyer") and
every other mention of their parts in the same text ("Byron said"). An entity gets
the same surrogate wherever it occurs, also in another spelling (upper case, other
separators), so references stay intact; without the key nobody can
recompute which. Numbers keep their separators and length, names their script
and, for given names, the gender that the title tells.

Surrogates are drawn from a keyed hash. All distinct entities of the corpus are
then checked: a surrogate that is someone's real data, or that two entities
share, is drawn again for all but one, until every entity has its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.operators.positions import materialize

# Titles in English, German, French, Spanish and Russian; the first two lists tell a gender.
MALE = "Mr|Mister|Sir|Lord|Herrn?|Monsieur|Señor|Don|Господин"
FEMALE = "Mrs|Ms|Miss|Lady|Frau|Madame|Mme|Mademoiselle|Señora|Señorita|Doña|Госпожа"
NEUTRAL = "Dr|Doctor|Prof|Professor"
TITLES = rf"(?:(?:{MALE}|{FEMALE}|{NEUTRAL})\b\.?[\h\n]+)+"
# A part of a name: an initial, or a word with inner capitals and apostrophes but without a final 's.
PART = r"\p{Lu}(?:\.|[\p{L}\p{M}]*+(?:['’](?!s(?!\p{L}))[\p{L}\p{M}]++)*+)"
PARTICLES = r"(?:(?:de|del|der|den|di|da|do|dos|du|la|las|le|los|ten|ter|van|von|vom|zu|zur|bin|ibn|al|el|y)[\h-]|[dl]['’])*+"
TITLED = rf"(?<![\p{{L}}\p{{N}}])(?=[MSLHDFPГ]){TITLES}{PARTICLES}{PART}(?:(?:[\h-]|(?<=\.)){PARTICLES}{PART})*+"
# Words before a number or secret that tell what it is, where its form alone does not.
NUMBER_CUES = (
    "tel|telefon|telephone|teléfono|téléphone|phone|mobile|mobil|móvil|handy|fax|call|card|karte|carte|tarjeta|iban|account|konto"
    "|ssn|social security|insurance|passport|pass|ausweis|id|dni|nie|nif|nir|steuer-id|tax id"
)
SECRET_CUES = "password|passwort|passwd|pwd|secret|token|api[_ -]?key|access[_ -]?key|private[_ -]?key|contraseña|mot de passe"
JOINT = r"(?:[ _]?(?:number|nummer|no|nr|número|numéro))?[.\"']?[ ]?[:=#]?[ ]?[\"']?"
END = r"(?![\p{L}\p{N}])"
# Everything starts where a word or number does, which is tested first: most characters go no further.
START = r"(?<![\p{L}\p{N}])"
PATTERN = "|".join(
    [
        r"(?<![._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
        rf"(?:[0-9a-f]{{32,}}+|[0-9A-F]{{32,}}+){END}",
        r"(?<!\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\p{N}|\.[0-9])",
        # IPv6, whole or shortened
        rf"(?=[0-9a-fA-F]{{1,4}}:)(?:(?:[0-9a-fA-F]{{1,4}}:){{7}}[0-9a-fA-F]{{1,4}}"
        rf"|(?=[a-fA-F:]*+[0-9])(?:[0-9a-fA-F]{{1,4}}:){{1,6}}(?::[0-9a-fA-F]{{1,4}}){{1,6}}){END}",
        # IBAN: at least ten digits, so that words in capitals are none
        rf"(?=[A-Z]{{2}}[0-9]{{2}})(?=(?:[A-Z ]{{0,6}}[0-9]){{10}})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?{END}",
        # Cards of 16, 15 and 14 digits
        r"[0-9]{4}(?:[ -]?[0-9]{4}){3}(?!\p{N})",
        r"3(?:[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}|(?:0[0-5]|[689][0-9])[0-9][ -]?[0-9]{6}[ -]?[0-9]{4})(?!\p{N})",
        # Phone numbers: with brackets, with a country code, in groups of 3-3-4, with a leading zero
        r"(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,5}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?!\p{N})",
        r"\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4}(?!\p{N})",
        r"(?:1[ .-])?(?:[0-9]{3}-[0-9]{3}-|[0-9]{3}\.[0-9]{3}\.|[0-9]{3} [0-9]{3} )[0-9]{4}(?!\p{N})",
        r"0[1-9][0-9]{0,3}(?:[ /-][0-9]{6,8}|[ /-][0-9]{3,4}[ -][0-9]{3,4}|(?:[ .][0-9]{2}){4})(?!\p{N})",
        # National ids: American, British, Spanish and French
        rf"(?:[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}|[A-Z]{{2}} ?[0-9]{{2}} ?[0-9]{{2}} ?[0-9]{{2}} ?[A-D]|(?:[0-9]{{8}}|[XYZ][0-9]{{7}})-?[A-Z]){END}",
        rf"[12] [0-9]{{2}} [01][0-9] [0-9][0-9AB] [0-9]{{3}} [0-9]{{3}}(?: [0-9]{{2}})?{END}",
        # Any other number of 6 digits and more after a word that says what it is
        rf"(?=[0-9A-Z]{{0,3}}[0-9])(?<=(?i:\b(?:{NUMBER_CUES}){JOINT}))(?=(?:[A-Z /.-]?[0-9]){{6}})[0-9A-Z]++(?:[ /.-][0-9]++)*+{END}",
        # Secrets: with a known beginning, after a word that says so, or long and mixed
        r"(?:[sprk]k[_-]|gh[pousr]_|github_pat_|glpat-|xox[abeprs]-|AKIA|ASIA|AIza)[\p{Alnum}_-]{16,}+",
        r"eyJ[\p{Alnum}_-]{8,}+\.[\p{Alnum}_-]{8,}+(?:\.[\p{Alnum}_-]++)?",
        rf"(?<=[:=][ \"']{{0,2}})(?<=(?i:(?:{SECRET_CUES})[\"']?[ ]?[:=][ ]?[\"']?))[^\s\"'\x01\x02]{{6,}}+",
        r"(?=[\p{Alnum}+/_]{24})(?=[a-z0-9+/_]*+[A-Z])(?=[A-Z0-9+/_]*+[a-z])(?=[A-Za-z+/_]*+[0-9])[\p{Alnum}+/_]{24,}+=*+",
    ]
)
# Set around each entity while a text is cut up; a text that holds them already loses them first.
MARK, FIELD = "\x01entity-5f0c93d1\x01", "\x02field-5f0c93d1\x02"
# Syllables of invented names, and the letters that write them in Cyrillic.
SYLLABLES = ["ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "ze", "lu", "du"]
LATIN, CYRILLIC = "abdefgiklmnoprstuvz", "абдефгиклмнопрстувз"
NUMBERS = ["phone", "card", "number"]
NAMES = ["male name", "female name", "surname"]


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def name_patterns(found: Column) -> list[Column]:
    """Patterns of a text's male given names, female given names and all its names.

    ``found`` holds the names with their titles. The patterns match them anywhere
    in the text, also in capitals.
    """

    def parts(names: Column) -> Column:
        return F.flatten(F.transform(names, lambda name: F.regexp_extract_all(name, F.lit(f"({PART})"), F.lit(1))))

    def given(titles: str) -> Column:
        # Without the title and the last part.
        titled = F.filter(found, lambda name: name.rlike(rf"^(?:{titles})\b"))
        return parts(F.transform(titled, lambda name: F.regexp_extract(name, rf"^{TITLES}(.*)\h", 1)))

    def pattern(names: Column) -> Column:
        written = F.array_distinct(F.concat(names, F.transform(names, F.upper)))
        # An initial ends with its full stop, any other part where the word does.
        ends = F.transform(
            written,
            lambda name: F.when(name.endswith("."), F.concat(F.substring(name, 1, 1), F.lit(r"\."))).otherwise(
                F.concat(F.regexp_replace(name, "['’]", "['’]"), F.lit(r"(?![\p{L}\p{M}\p{N}])"))
            ),
        )
        return F.array_join(F.concat(F.array(F.lit("(?!)")), ends), "|")

    everything = parts(F.transform(found, lambda name: F.regexp_replace(name, f"^{TITLES}", "")))
    return [pattern(given(MALE)), pattern(given(FEMALE)), pattern(everything)]


def entity(piece: Column) -> Column:
    """Struct (kind, canonical, mention) of a marked entity."""
    return computed_once(F.split(piece, FIELD), lambda fields: computed_once(kind_of(fields), lambda k: named(fields, k)))


def kind_of(fields: Column) -> Column:
    mention = F.get(fields, F.lit(3))
    return (
        F.when(F.get(fields, F.lit(0)) != "", "male name")
        .when(F.get(fields, F.lit(1)) != "", "female name")
        .when(F.get(fields, F.lit(2)) != "", "surname")
        .when(F.contains(mention, F.lit("@")), "email")
        .when(mention.rlike("^[0-9a-fA-F]{32,}$"), "secret")
        .when(mention.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"), "ip")
        .when(mention.rlike(r"^[+(]"), "phone")
        .when(mention.rlike(r"^[0-9]{4}(?:[ -]?[0-9]{4}){3}$"), "card")
        .when(mention.rlike(r"^[0-9a-fA-F]*:[0-9a-fA-F:]*$"), "ipv6")
        .when(mention.rlike(r"^[0-9 /.()-]+$"), "number")
        .when(mention.rlike(r"^[0-9A-Z /.-]+$"), "code")
        .otherwise("mixed secret")
    )


def named(fields: Column, kind: Column) -> Column:
    mention = F.get(fields, F.lit(3))
    digits = F.regexp_replace(mention, "[^0-9]", "")
    canonical = F.when(kind.isin(NUMBERS), digits).when(kind.isin("email", "secret"), F.lower(mention))
    canonical = canonical.when(kind == "code", F.regexp_replace(mention, "[ /.-]", "")).when(kind == "ipv6", F.lower(mention))
    canonical = canonical.when(kind.isin(NAMES), F.translate(F.lower(mention), "’", "'"))
    return F.struct(kind.alias("kind"), canonical.otherwise(mention).alias("canonical"), mention.alias("mention"))


def surrogate(kind: Column, canonical: Column, attempt: Column, key: str, shape: Callable[..., Column] | None = None) -> Column:
    """Canonical surrogate of an entity: the draw number ``attempt`` of its keyed hash, in the form ``shape`` gives it."""
    inner = F.sha2(F.concat_ws("|", F.lit(key), kind, canonical, attempt.cast("string")), 256)
    draw = F.sha2(F.concat(F.lit(key), inner), 256)
    return computed_once(draw, lambda d: (shape or shaped)(kind, canonical, attempt, d))


def shaped(kind: Column, canonical: Column, attempt: Column, draw: Column) -> Column:
    """The hexadecimal ``draw`` as an entity of this kind."""

    def number(place: int) -> Column:
        return F.conv(F.substring(draw, 2 * place + 1, 2), 16, 10).cast("int")

    def syllable(place: int) -> Column:
        return F.get(F.array(*map(F.lit, SYLLABLES)), number(place) % len(SYLLABLES))

    digits = F.translate(draw, "abcdef", "012345")
    same_length = F.concat(F.substring(canonical, 1, 1), F.substr(digits, F.lit(1), F.length(canonical) - 1))
    # Each further attempt adds a syllable, so names never run out.
    longer = F.array_join(F.transform(F.array_repeat(syllable(3), attempt), lambda s: s), "")
    long_draw = F.repeat(draw, F.ceil(F.length(canonical) / 64).cast("int"))
    ending = F.when(kind == "male name", "n").when(kind == "female name", "na").otherwise("ter")
    name = F.concat(syllable(0), syllable(1), syllable(2), longer, ending)
    return (
        F.when(kind == "email", F.concat(F.translate(F.substring(draw, 1, 16), "0123456789", "ghijklmnop"), F.lit("@example.org")))
        .when(kind == "secret", F.substr(long_draw, F.lit(1), F.length(canonical)))
        .when(kind == "ip", F.concat_ws(".", *[(number(i) % 254 + 1).cast("string") for i in range(4)]))
        .when(kind.isin(NUMBERS), same_length)
        .when(kind.isin("code", "ipv6", "mixed secret"), alike(canonical, long_draw, kind == "ipv6"))
        .when(canonical.rlike(r"^\p{IsCyrillic}"), F.translate(name, LATIN, CYRILLIC))
        .otherwise(name)
    )


def alike(canonical: Column, draw: Column, hexadecimal: Column) -> Column:
    """``canonical`` with every digit and letter replaced by one of its sort, taken from ``draw``."""

    def sign(old: Column, place: Column) -> Column:
        drawn = F.substr(draw, place + 1, F.lit(1))
        letter = F.translate(drawn, "0123456789", "ghijklmnop")
        return (
            F.when(~old.rlike(r"[\p{L}\p{N}]"), old)
            .when(hexadecimal, drawn)
            .when(old.rlike("[0-9]"), F.translate(drawn, "abcdef", "012345"))
            .when(old == F.lower(old), letter)
            .otherwise(F.upper(letter))
        )

    return F.array_join(F.transform(F.split(canonical, ""), sign), "")


def in_format_of(mention: Column, kind: Column, drawn: Column) -> Column:
    """The surrogate written like the mention: its separators, or its capitals."""
    gaps = F.split(mention, "[0-9]")
    filled = F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.substr(drawn, i + 1, F.lit(1)))), "")
    capitals = kind.isin("email", "secret") & (mention == F.upper(mention))
    initial = F.concat(F.upper(F.substring(drawn, 1, 1)), F.lit("."))
    shouted = (mention == F.upper(mention)) & (F.length(mention) > 1)
    name = F.when(mention.endswith("."), initial).when(shouted, F.upper(drawn)).otherwise(F.initcap(drawn))
    # A code is written in groups like the mention: each sign takes the place of as many as came before it.
    signs = F.split(mention, "")
    grouped = F.array_join(
        F.transform(
            signs,
            lambda sign, i: F.when(sign.rlike("[ /.-]"), sign).otherwise(
                F.substr(drawn, F.length(F.regexp_replace(F.substr(mention, F.lit(1), i + 1), "[ /.-]", "")), F.lit(1))
            ),
        ),
        "",
    )
    written = F.when(kind.isin(NUMBERS), filled).when(kind == "code", grouped).when(kind.isin(NAMES), name)
    return written.when(capitals, F.upper(drawn)).otherwise(drawn)


def redrawn(entities: DataFrame, key: str, shape: Callable[..., Column] | None = None) -> DataFrame:
    """(kind, canonical, attempt) of the entities whose first surrogate clashes.

    ``entities`` holds every distinct (kind, canonical) once.
    """
    real = entities.select("kind", F.col("canonical").alias("drawn"))
    pending, taken, settled, attempt = entities, real, None, 0
    while True:
        drawn = pending.withColumn("drawn", surrogate(F.col("kind"), F.col("canonical"), F.lit(attempt), key, shape))
        first = drawn.groupBy("kind", "drawn").agg(F.min("canonical").alias("canonical"))
        won = materialize(first.join(taken, ["kind", "drawn"], "left_anti"))
        rest = materialize(pending.join(won, ["kind", "canonical"], "left_anti"))
        if attempt:
            now = won.select("kind", "canonical", F.lit(attempt).alias("attempt"))
            settled = now if settled is None else settled.union(now)
        if rest.isEmpty():
            return settled if settled is not None else rest.withColumn("attempt", F.lit(0))
        pending, taken, attempt = rest, taken.union(won.select("kind", "drawn")), attempt + 1


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each input row as struct ``row``, with ``clean_text`` and ``n_replaced``.

    Texts without personal data are returned unchanged; a null text stays null with
    nothing replaced; null ids and repeated rows are treated like any other row;
    other columns travel inside ``row`` untouched, so their names cannot clash; an
    empty table gives an empty result.
    """
    given = F.col(f"row.`{text_col}`")
    marks = [F.replace(given, F.lit(MARK), F.lit("")), F.lit(FIELD), F.lit("")]
    text = F.when(given.contains(MARK) | given.contains(FIELD), F.replace(*marks)).otherwise(given)
    male, female, other = name_patterns(F.col("found"))
    # The same pattern for all texts without names, so it is compiled once for them.
    own = F.concat(F.lit(f"{START}(?:{PATTERN}|("), male, F.lit(")|("), female, F.lit(")|("), other, F.lit("))"))
    pattern = F.when(F.size("found") > 0, own).otherwise(f"{START}(?:{PATTERN}|(?!)()()())")
    marked = F.regexp_replace(text, pattern, F.lit(f"{MARK}$1{FIELD}$2{FIELD}$3{FIELD}$0{MARK}"))
    titled = docs.select(F.struct("*").alias("row"))
    titled = titled.withColumn("found", F.regexp_extract_all(text, F.lit(TITLED), F.lit(0)))
    cut = titled.select("row", F.split(marked, MARK).alias("pieces"))
    found = F.transform(F.filter("pieces", lambda _, i: i % 2 == 1), entity)
    mentions = cut.select(
        F.col(f"row.`{id_col}`").alias("id"), F.xxhash64(f"row.`{text_col}`").alias("hash"), F.explode(found).alias("e")
    ).select("id", "hash", "e.kind", "e.canonical")
    mentions = materialize(mentions.distinct())
    again = redrawn(materialize(mentions.select("kind", "canonical").distinct()), key)

    # Draw numbers other than 0, by document; few documents have any.
    attempts = F.map_from_entries(F.collect_set(F.struct(F.concat_ws("|", "kind", "canonical"), "attempt")))
    by_text = mentions.join(again, ["kind", "canonical"]).groupBy("id", "hash").agg(attempts.alias("attempts"))
    same = F.col(f"row.`{id_col}`").eqNullSafe(F.col("id")) & (F.xxhash64(f"row.`{text_col}`") == F.col("hash"))
    cut = cut.join(by_text, same, "left")

    def written(e: Column) -> Column:
        name = F.concat_ws("|", e["kind"], e["canonical"])
        attempt = F.coalesce(F.try_element_at("attempts", name), F.lit(0))
        drawn = surrogate(e["kind"], e["canonical"], attempt, key)
        return computed_once(drawn, lambda d: in_format_of(e["mention"], e["kind"], d))

    def replaced(piece: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, piece).otherwise(computed_once(entity(piece), written))

    count = F.coalesce(F.floor(F.size("pieces") / 2), F.lit(0)).cast("long")
    return cut.select(
        "row",
        F.array_join(F.transform("pieces", replaced), "").alias("clean_text"),
        F.greatest(count, F.lit(0).cast("long")).alias("n_replaced"),
    )
