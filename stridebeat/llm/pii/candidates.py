"""PII recognizers: four deterministic rules, plus high-recall generators of model-scored candidates.

Patterns use possessive quantifiers and lookbehinds so that they run in linear time and do not
overflow the stack on long runs of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    length,
    lit,
    regexp_count,
    struct,
    transform,
    when,
)

from stridebeat.llm.pii.expressions import (
    extract_digits,
    let,
    matches,
    passes_luhn,
    passes_mod97,
)


@dataclass(frozen=True)
class PiiRecognizer:
    """A regex recognizer for one kind of PII.

    It runs only on texts that match the prefilter regex `needs`. `is_well_formed` validates the
    checksum or strict format, and `cues` are context keywords that typically precede a match.
    """

    kind: str
    needs: str
    pattern: str
    is_well_formed: Callable[[Column], Column]
    cues: str = ""


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(f"^(?:{pattern})$")


_DIGIT_PATTERN = "[0-9]"
_SYMBOL_PATTERN = r"[@:=\[(]"
_CAPITALIZED_WORD_PATTERN = r"\p{Ll} \p{Lu}"
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

RULES = (
    PiiRecognizer(
        "email",
        _SYMBOL_PATTERN,
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    PiiRecognizer(
        "ip",
        _DIGIT_PATTERN,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _regex_validator(rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"),
    ),
    PiiRecognizer("card", _DIGIT_PATTERN, "[0-9](?:[ -]?[0-9])++", passes_luhn),
    PiiRecognizer(
        "phone",
        _DIGIT_PATTERN,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(extract_digits(value)).between(9, 15),
    ),
)

CANDIDATE_GENERATORS = (
    PiiRecognizer(
        "payment_number",
        _DIGIT_PATTERN,
        r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
        passes_luhn,
        "card|visa|mastercard|amex|karte|carte|tarjeta",
    ),
    PiiRecognizer(
        "local_number",
        _DIGIT_PATTERN,
        r"(?<![\w.+-])(?:\(\d{2,5}\) ?\d{2,4}|\d{2,5})(?:[ ./-]\d{2,8}){1,4}(?!\w)",
        _regex_validator(r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d(?:[ .]\d\d){4}"),
        "tel|phone|call|mobile|cell|fax|telefon|téléphone|teléfono",
    ),
    PiiRecognizer(
        "national_id",
        _DIGIT_PATTERN,
        r"(?<![\w.-])\d{3}[ -]?\d\d[ -]?\d{4}(?![\w-])",
        _regex_validator(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
        "ssn|social security|tax id|passport",
    ),
    PiiRecognizer(
        "bank_account",
        _DIGIT_PATTERN,
        r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
        passes_mod97,
        "iban|account|konto|compte|cuenta",
    ),
    PiiRecognizer(
        "device_address",
        _SYMBOL_PATTERN,
        r"(?<![\w:])\p{XDigit}{1,4}(?::\p{XDigit}{0,4}){1,6}:\p{XDigit}{1,4}(?![\w:])",
        _regex_validator(r"(?:\w+:){7}\w+|\w{4}(?::\w+)*::[\w:]+|(?:\w\w:){5}\w\w"),
        "ip|ipv6|mac|address|client|host",
    ),
    PiiRecognizer(
        "birth_date",
        _DIGIT_PATTERN,
        r"(?<![\w./-])\d{1,4}[./-]\d\d?[./-]\d{2,4}(?!\w)",
        _regex_validator(
            r"(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]?\d[./][0-3]?\d[./](?:19|20)\d\d"
        ),
        "born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
    PiiRecognizer(
        "secret",
        _DIGIT_PATTERN,
        r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
        _regex_validator(r"(?:AKIA|gh[pos]_|sk[-_]|xox[bp]-|eyJ)(?=.*\d).*"),
        "token|secret|key|apikey|bearer|credentials?",
    ),
    PiiRecognizer(
        "password",
        _SYMBOL_PATTERN,
        r"""(?<=[:=] ?["']?)[^\s"',;:=]{6,}+""",
        _regex_validator(r"(?=.*\d)(?=.*\p{L})[^/]*"),
        "password|passwd|pwd|passwort|mot de passe|contraseña",
    ),
    PiiRecognizer(
        "spelled_address",
        _SYMBOL_PATTERN,
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        _regex_validator(r".*\W\p{L}{2,6}"),
        "e-?mail|contact|write",
    ),
    PiiRecognizer(
        "name",
        _CAPITALIZED_WORD_PATTERN,
        r"(?<!\p{L})(?!(?:Dear|Herr|Frau|Mrs?|Ms|Dr) )\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}",
        _regex_validator(r"\p{L}{3,12} \p{L}{3,15}"),
        "mrs?|ms|dr|dear|name is|name|patient|signed|herr|frau|mme|señora?",
    ),
)

PII_KINDS = [recognizer.kind for recognizer in (*RULES, *CANDIDATE_GENERATORS)]

# Context keywords indicating that the following number or code is not PII.
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|sku|serial|tracking|version|build|commit|sha|sha1|sha256|md5|checksum"
    "|hash|ref|ticket|released|updated|published|pages?|total"
)
_UNITS_PATTERN = r"^ ?(?:%|€|\$|(?:kg|km|ms|usd|eur|bytes|points)\b)"


def _build_context_pattern(keywords: str) -> str:
    """Build a regex for text that ends in a keyword followed by at most two short words."""
    return rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:\P{{L}}+\p{{Ll}}{{1,6}}){{0,2}}[^\p{{L}}\d]*$"


def _recognizer_features(recognizer: PiiRecognizer, match: Column) -> Column:
    """Build the recognizer-specific features: format validity, keyword match and one-hot kind."""
    return array(
        recognizer.is_well_formed(match["value"]),
        match["before"].rlike(_build_context_pattern(recognizer.cues)),
        *[lit(other is recognizer) for other in CANDIDATE_GENERATORS],
    )


def _common_features(match: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]
    counts = [
        regexp_count(value, lit(char_class))
        for char_class in (r"\d", r"\p{Lu}", r"\p{Ll}", r"\W")
    ]
    context_features = array(
        before.rlike(_build_context_pattern(_NON_PII_KEYWORDS)),
        before.rlike("""[:=] ?["']?$"""),
        before.rlike(r"\d\W?$"),
        after.rlike(r"^\W?\d"),
        after.rlike(_UNITS_PATTERN),
    )
    shape_features = array(
        length(value), counts[0], *[count / length(value) for count in counts]
    )
    return concat(shape_features, context_features.cast("array<double>"))


def _collect_matches(
    text: Column, recognizers: tuple[PiiRecognizer, ...], convert: Callable
) -> Column:
    """Concatenate `convert(recognizer, matches)` for each recognizer whose prefilter matches."""
    prefilters = list(dict.fromkeys(recognizer.needs for recognizer in recognizers))

    def run_recognizers(prefilter_hits: Column) -> Column:
        results = [
            when(
                prefilter_hits[prefilters.index(recognizer.needs)],
                convert(recognizer, matches(text, recognizer.pattern)),
            )
            for recognizer in recognizers
        ]
        return flatten(F.filter(array(*results), lambda spans: spans.isNotNull()))

    return let(
        array(*[text.rlike(prefilter) for prefilter in prefilters]), run_recognizers
    )


def _span_columns(recognizer: PiiRecognizer, match: Column) -> list[Column]:
    return [
        lit(recognizer.kind).alias("kind"),
        *[match[field].alias(field) for field in ("start", "end")],
    ]


def find_rule_spans(text: Column) -> Column:
    """Return `kind`, `start` and `end` for each `RULES` match that passes validation."""

    def to_valid_spans(recognizer: PiiRecognizer, regex_matches: Column) -> Column:
        valid_matches = F.filter(
            regex_matches, lambda match: recognizer.is_well_formed(match["value"])
        )
        return transform(
            valid_matches, lambda match: struct(*_span_columns(recognizer, match))
        )

    return _collect_matches(text, RULES, to_valid_spans)


def find_candidate_spans(text: Column) -> Column:
    """Return `kind`, `start`, `end` and `features` for each `CANDIDATE_GENERATORS` match.

    Spans may overlap.
    """

    def to_candidates(recognizer: PiiRecognizer, regex_matches: Column) -> Column:
        def build_candidate(match: Column) -> Column:
            recognizer_features = _recognizer_features(recognizer, match).cast(
                "array<double>"
            )
            return struct(
                *_span_columns(recognizer, match),
                recognizer_features.alias("own"),
                match.alias("match"),
            )

        return transform(regex_matches, build_candidate)

    def assemble_features(candidate: Column) -> Column:
        features = concat(candidate["own"], _common_features(candidate["match"]))
        span_columns = [
            candidate[field].alias(field) for field in ("kind", "start", "end")
        ]
        return struct(*span_columns, features.alias("features"))

    return transform(
        _collect_matches(text, CANDIDATE_GENERATORS, to_candidates), assemble_features
    )
