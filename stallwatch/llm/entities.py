"""Detect PII in text: addresses, numbers, secrets and names. Patterns use Java regex syntax."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    substr,
    when,
)

# Common given names, grouped by gender and script.
GIVEN_NAMES = (
    "Alice Anna Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer Julia Laura Linda "
    "Lucía Maria Marie Mary Olivia Sarah Sophie Susan",
    "Antonio Carlos Daniel David Hans Jacques James Javier John José Juan Klaus Louis Michael Miguel Paul Peter "
    "Pierre Richard Robert Stefan Thomas William Wolfgang",
    "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей",
    "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
)
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra"

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_COUNTRY_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})[ .-]?"
)
_NORTH_AMERICAN_NUMBER = r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
_SECRET_NAME = r"(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)"
_GIVEN_NAME = f"(?:{'|'.join(' '.join(GIVEN_NAMES).split())})"
_TITLE = rf"(?:{'|'.join(TITLES.split())})\.?"


@dataclass(frozen=True)
class EntityPattern:
    """Regexes for one format of an entity `kind`: `lead` matches the context prefix and `value` the entity itself."""

    kind: str
    lead: str
    value: str


FAMILY_NAME = EntityPattern(
    "name",
    rf"(?=\p{{Lu}})(?:(?:{_TITLE}|{_GIVEN_NAME}) ){{1,4}}",
    rf"(?:O'|Ma?c)?\p{{Lu}}\p{{Ll}}++(?:-\p{{Lu}}\p{{Ll}}++)?{_WORD_END}",
)
EMAIL = EntityPattern(
    "email",
    "",
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]++\.){1,8}\p{L}{2,}+",
)
NUMBERS = (
    EntityPattern("ip", "", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"),
    EntityPattern(
        "card",
        "",
        rf"(?:[2-6]\d{{3}}(?:[ -]?\d{{4}}){{3}}|3[47]\d\d[ -]?\d{{6}}[ -]?\d{{5}}){_WORD_END}",
    ),
    EntityPattern("ssn", "", r"\d{3}-\d\d-\d{4}(?!-?\d)"),
    EntityPattern("phone", r"(?:\+1[ .-]?)?", rf"{_NORTH_AMERICAN_NUMBER}(?!\d)"),
    EntityPattern(
        "phone", _COUNTRY_CODE, r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}(?!\d)"
    ),
)
SECRETS = (
    EntityPattern("secret", "A[KS]IA", f"[A-Z0-9]{{16}}{_WORD_END}"),
    EntityPattern("secret", "(?:gh[oprsu]_|sk-|xox[abp]-)", r"[\w-]{20,}+"),
    EntityPattern(
        "secret",
        rf"""{_SECRET_NAME}["']?(?: ?= ?["']?|: ?["']|: ?(?=\S{{0,64}}\d))""",
        r"""[^\s"',;]{6,}(?<!\.)""",
    ),
)
ENTITY_PATTERNS = (EMAIL, *NUMBERS, *SECRETS, FAMILY_NAME)


def build_mention_pattern(text: Column) -> Column:
    """Build a per-document regex that matches every entity pattern, plus any family names detected in the text.

    For example, if the text contains "Ms Anna Berg", a standalone "Berg" also matches.
    """

    def join_patterns(*patterns: EntityPattern) -> str:
        return "|".join(pattern.lead + pattern.value for pattern in patterns)

    family_names = regexp_extract_all(
        text, lit(f"{_WORD_START}{FAMILY_NAME.lead}({FAMILY_NAME.value})")
    )
    entity_regex = rf"{join_patterns(EMAIL)}|(?=[\d+(])(?:{join_patterns(*NUMBERS)})|{join_patterns(*SECRETS, FAMILY_NAME)}"
    family_name_regex = concat_ws("|", lit("(?!)"), array_distinct(family_names))
    return concat(
        lit(f"{_WORD_START}(?:{entity_regex}|(?:"),
        family_name_regex,
        lit(f"){_WORD_END})"),
    )


def parse_mention(mention: Column) -> Column:
    """Parse a `build_mention_pattern` match into a struct of `kind`, prefix (`lead`) and entity text (`written`)."""

    def build_struct(kind: str, prefix: Column) -> Column:
        entity_text = substr(mention, length(prefix) + 1)
        return struct(
            lit(kind).alias("kind"), prefix.alias("lead"), entity_text.alias("written")
        )

    cases = []
    for pattern in ENTITY_PATTERNS:
        anchored_regex = f"^({pattern.lead}){pattern.value}$"
        cases.append(
            when(
                mention.rlike(anchored_regex),
                build_struct(pattern.kind, regexp_extract(mention, anchored_regex, 1)),
            )
        )
    return coalesce(*cases, build_struct("name", lit("")))
