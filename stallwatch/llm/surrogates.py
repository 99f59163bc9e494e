"""Pseudonymize PII with realistic surrogates, keeping the text natural and mentions consistent.

An entity's surrogate is derived from an HMAC of the entity under a secret key. It preserves the kind, length,
script and format; names keep their gender, and card numbers pass the Luhn check. All mentions of an entity
get the same surrogate, regardless of document, case or format. Surrogates are unique and never match a real
entity in the corpus: colliding candidates are rejected and resampled.

All logic is implemented as Spark SQL expressions. The key is embedded in the query plans, so treat plans and
event logs as secrets too.
"""

import hashlib
import hmac
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    explode,
    get,
    inline,
    length,
    lit,
    lower,
    lpad,
    min_by,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from stallwatch.llm.entities import GIVEN_NAMES, build_mention_pattern, parse_mention
from stallwatch.llm.frames import row_key, with_lookup
from stallwatch.operators.joins import broadcast_if_small, salted_join
from stallwatch.sources.scratch import materialize, scratch_scope

DIGITS = "0123456789"
# Characters are replaced within their alphabet. Vowels and consonants are separate to keep words pronounceable.
LETTERS = "aeiou bcdfghjklmnpqrstvwxyz аеиоуыэюя бвгджзклмнпрстфхцчшщ αεηιουω άέήίόύώ βγδζθκλμνξπρστφχψ".split()
ALPHABETS = (DIGITS, *LETTERS, *(letters.upper() for letters in LETTERS))
HEX_ALPHABETS = (DIGITS, "abcdef", "ABCDEF")
# Inclusive code point range to sample from, by script, for letters outside those alphabets.
SCRIPT_RANGES = {
    "Latin": (0x0061, 0x007A),
    "Greek": (0x03B1, 0x03C9),
    "Cyrillic": (0x0430, 0x044F),
    "Hebrew": (0x05D0, 0x05EA),
    "Arabic": (0x0627, 0x063A),
    "Devanagari": (0x0915, 0x0939),
    "Thai": (0x0E01, 0x0E2E),
    "Hiragana": (0x3041, 0x3093),
    "Katakana": (0x30A1, 0x30F3),
    "Han": (0x4E00, 0x9FA5),
    "Hangul": (0xAC00, 0xD7A3),
}
GENDERED_ENDING = "(?<=..)(?:[её]ва?|ова?|ина?|ская|ский|ova|eva|sk[aiy]|ος|ου|ης|ας)$"
DIGIT_KINDS = ("card", "phone", "ssn")
MAX_REDRAWS = 8
SAME_LENGTH_ROUNDS = 3


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace the entities in `text` with surrogates derived from `key`, and add `replaced_kinds` in text order.

    Null text stays null and text without entities is unchanged; both get an empty list. IDs do not affect
    the result, so rows with null or duplicate IDs are treated like any other.
    """
    if not key:
        raise ValueError("surrogates need a key")
    pattern = build_mention_pattern(col("text"))
    with scratch_scope(docs.sparkSession) as persist_result:
        matches = docs.select(
            row_key().alias("key"),
            regexp_extract_all("text", pattern, 0).alias("mentions"),
        )
        matches = (
            materialize(matches)
            .select("key", posexplode("mentions").alias("position", "mention"))
            .distinct()
        )
        mentions = matches.select(
            "key", "position", inline(array(parse_mention(col("mention"))))
        )
        mentions = materialize(mentions.withColumn("value", _canonicalize_mention()))
        surrogates = assign_surrogates(mentions.select("kind", "value").distinct(), key)
        replacement = concat(
            _replace_given_names(col("lead"), key), _apply_mention_format()
        )
        entry = struct("position", "kind", replacement.alias("text"))
        entries = salted_join(mentions, surrogates, ["kind", "value"]).select(
            "key", entry.alias("entry")
        )
        replacements = persist_result(
            entries.groupBy("key").agg(
                sort_array(collect_list("entry")).alias("entries")
            )
        )

    def apply_replacements(entries: Column) -> Column:
        text = when(entries.isNull(), col("text")).otherwise(
            _interleave(split("text", pattern), entries["text"])
        )
        return struct(
            text.alias("text"),
            coalesce(entries["kind"], array()).alias("replaced_kinds"),
        )

    return with_lookup(
        docs, row_key(), broadcast_if_small(replacements), apply_replacements
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct (`kind`, `value`) a unique `surrogate` that does not match a real entity.

    Collisions are resolved by earliest attempt, then by smallest value. If a format has too few possible
    values for its entities, candidates in later rounds grow by one character per round: uniqueness takes
    priority over preserving length.
    """
    entities = pending = materialize(entities)
    reserved = [entities.toDF("kind", "surrogate")]
    assigned = []
    for round_number in count():
        attempts = [
            round_number * MAX_REDRAWS + i
            for i in range(MAX_REDRAWS if round_number else 1)
        ]
        candidates = pending.withColumn("attempt", explode(lit(attempts)))
        candidates = candidates.withColumns(
            {
                "seed": _hmac(key, concat_ws(":", "kind", "attempt", "value")),
                "host_seed": _hmac(key, substring_index("value", "@", -1)),
            }
        )
        candidates = candidates.withColumn(
            "surrogate",
            _generate_surrogate(max(0, round_number + 1 - SAME_LENGTH_ROUNDS)),
        )
        candidates = materialize(candidates.drop("seed", "host_seed"))
        available = candidates.join(
            reduce(DataFrame.union, reserved), ["kind", "surrogate"], "anti"
        )
        deduped = available.groupBy("kind", "surrogate").agg(
            F.min(struct("attempt", "value")).alias("winner")
        )
        accepted = deduped.select("kind", "surrogate", "winner.*").groupBy(
            "kind", "value"
        )
        accepted = accepted.agg(min_by("surrogate", "attempt").alias("surrogate"))
        round_result = materialize(pending.join(accepted, ["kind", "value"], "left"))
        assigned.append(round_result.filter("surrogate IS NOT NULL"))
        reserved.append(assigned[-1].select("kind", "surrogate"))
        pending = round_result.filter("surrogate IS NULL").drop("surrogate")
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)


def _canonicalize_mention() -> Column:
    """Normalize a mention so that all mentions of the same entity compare equal."""
    kind, mention = col("kind"), col("written")
    digits = when(kind.isin(*DIGIT_KINDS), regexp_replace(mention, r"\D", ""))
    return digits.when(kind.isin("email", "name"), lower(mention)).otherwise(mention)


def _apply_mention_format() -> Column:
    """Apply the original mention's separators or capitalization to its surrogate."""

    def match_case(original: Column, character: Column) -> Column:
        return when(original != lower(original), upper(character)).otherwise(character)

    kind = col("kind")
    mention = col("written")
    characters = _split_characters(col("surrogate"))
    cased = array_join(zip_with(_split_characters(mention), characters, match_case), "")
    formatted = when(
        kind.isin(*DIGIT_KINDS), _interleave(split(mention, r"\d"), characters)
    )
    return formatted.when(kind.isin("email", "name"), cased).otherwise(col("surrogate"))


def _replace_given_names(prefix: Column, key: str) -> Column:
    """Map given names one-to-one to others of the same gender and script, using a keyed cyclic permutation."""
    name_mapping = {}
    for group in GIVEN_NAMES:
        names = sorted(
            group.split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        name_mapping.update(zip(names, names[1:] + names[:1]))
    lookup = str_to_map(
        lit(
            ",".join(
                f"{name}:{replacement}" for name, replacement in name_mapping.items()
            )
        )
    )
    return array_join(
        transform(split(prefix, " "), lambda word: coalesce(lookup[word], word)), " "
    )


def _generate_surrogate(extra_chars: int) -> Column:
    """Generate a candidate from the row's `kind`, `value` and `seed` that is `extra_chars` longer than the value."""
    value, seed = col("value"), col("seed")
    padding = lit("0" * extra_chars)
    tail = substr(value, lit(2))

    host = regexp_extract(value, r"@(.*)\.", 1)
    tld = substring_index(value, ".", -1)
    local_part = _scramble(concat(substring_index(value, "@", 1), padding), seed)
    stem = concat(
        repeat(F.left(value, lit(1)), extra_chars),
        regexp_replace(value, GENDERED_ENDING, ""),
    )
    account = concat(
        F.left(value, lit(1)), _scramble(concat(substr(value, lit(3)), padding), seed)
    )
    octets = transform(
        split(value, r"\."),
        lambda octet, index: _generate_octet(length(octet), seed, index),
    )
    secret = when(
        value.rlike("^[0-9a-fA-F]+$"),
        _scramble(concat(value, padding), seed, HEX_ALPHABETS),
    )
    candidates_by_kind = {
        "email": concat(
            local_part, lit("@"), _scramble(host, col("host_seed")), lit("."), tld
        ),
        "name": concat(
            _scramble(stem, seed), regexp_extract(value, GENDERED_ENDING, 0)
        ),
        "card": concat(account, _luhn_digit(account)),
        "phone": concat(
            (2 + _draw(seed, lit(-1), 8)).cast("string"),
            _scramble(concat(tail, padding), seed),
        ),
        "ip": concat(array_join(octets, "."), _scramble(padding, seed)),
        "secret": secret,
    }
    kind_cases = (
        when(col("kind") == kind, candidate)
        for kind, candidate in candidates_by_kind.items()
    )
    return coalesce(*kind_cases, _scramble(concat(value, padding), seed))


def _scramble(
    text: Column, seed: Column, alphabets: Sequence[str] = ALPHABETS
) -> Column:
    """Resample each letter and digit from its alphabet or script, leaving other characters unchanged."""

    def resample_character(character: Column, index: Column) -> Column:
        def sample_from_alphabet(alphabet: Column) -> Column:
            return substr(alphabet, _draw(seed, index, length(alphabet)) + 1, lit(1))

        matching_alphabets = F.filter(
            split(lit(" ".join(alphabets)), " "),
            lambda alphabet: alphabet.contains(character),
        )
        code_point = coalesce(
            *(
                when(
                    character.rlike(rf"\p{{Is{script}}}"),
                    first + _draw(seed, index, last - first + 1),
                )
                for script, (first, last) in SCRIPT_RANGES.items()
            )
        )
        script_fallback = decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE")
        return coalesce(
            get(transform(matching_alphabets, sample_from_alphabet), 0),
            script_fallback,
            character,
        )

    return array_join(transform(_split_characters(text), resample_character), "")


def _generate_octet(num_digits: Column, seed: Column, index: Column) -> Column:
    min_value = lit([1, 10, 100])[num_digits - 1]
    num_choices = lit([9, 90, 155])[num_digits - 1]
    return (min_value + _draw(seed, index, num_choices)).cast("string")


def _luhn_digit(number: Column) -> Column:
    doubled = lit([sum(divmod(2 * digit, 10)) for digit in range(10)])
    digits = reverse(_split_characters(number)).cast("array<int>")
    terms = transform(
        digits,
        lambda digit, index: when(index % 2 == 0, doubled[digit]).otherwise(digit),
    )
    return pmod(
        -aggregate(terms, lit(0), lambda total, term: total + term), lit(10)
    ).cast("string")


def _draw(seed: Column, index: Column, num_choices: Column | int) -> Column:
    return pmod(xxhash64(index, seed), lit(num_choices)).cast("int")


def _hmac(key: str, message: Column) -> Column:
    """Compute HMAC-SHA-256 (RFC 2104), using the SHA-256 digest of `key` as the HMAC key."""
    key_block = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in key_block)), digest), 256)
        )
    return digest


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _interleave(segments: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(
            segments, replacements, lambda left, right: concat_ws("", left, right)
        ),
        "",
    )
