"""Synthetic training data for the default model, for users without their own annotations.

Every name, number and key is randomly generated; none is real PII. Half of the sentences contain
PII, and the rest contain hard negatives that a candidate generator also matches.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from stridebeat.operators.frames import create_literal_df

ANNOTATED_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

# Template placeholders that expand to a random character. In addition, ~ and ^ expand to a
# lower-case or capitalised word, and a trailing L or M requests valid Luhn or mod-97 check digits.
_ALPHABETS = {
    "#": string.digits,
    "!": "12345",
    "%": "0123456789abcdef",
    "$": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_CARD_TEMPLATES = [
    "#" * 16,
    "#" * 15,
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
]
_PHONE_TEMPLATES = ["(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"]
_IBAN_TEMPLATES = [
    "DE00" + "#" * 18,
    "FR00" + " ####" * 5 + " ###",
    "ES00" + " ####" * 5,
]
_DATE_TEMPLATES = ["19##-0!-1#", "20##-1!-2#", "!/1!/19##", "2!.0!.19##"]
_SECRET_TEMPLATES = [
    "%" * 32,
    "%" * 40,
    "%" * 64,
    "*" * 23 + "#",
    "*" * 39 + "#",
    "#" + "*" * 41 + "==",
]
_DEVICE_ADDRESS_TEMPLATES = [
    ":".join(["%%%%"] * 8),
    "2001:db8::%%%:%%%%",
    ":".join(["%%"] * 6),
]
_OBFUSCATED_EMAIL_TEMPLATES = [
    "~ [at] ~ [dot] com",
    "~.~(at)~.org",
    "~## (at) ~ (dot) net",
]

# Per kind: (templates that are PII on their own, templates that need context, context prefixes).
_PII_TEMPLATES = {
    "payment_number": (
        [f"{card}L" for card in _CARD_TEMPLATES],
        _CARD_TEMPLATES,
        ["card number ", "Visa: "],
    ),
    "local_number": (
        _PHONE_TEMPLATES,
        ["0### ######", "###-####", "### ### ###"],
        ["Tel. ", "call me at "],
    ),
    "national_id": (
        ["!##-!#-!###"],
        ["#" * 9, "### ## ####"],
        ["SSN: ", "passport no. "],
    ),
    "bank_account": (
        [f"{iban}M" for iban in _IBAN_TEMPLATES],
        _IBAN_TEMPLATES,
        ["IBAN ", "account: "],
    ),
    "device_address": (_DEVICE_ADDRESS_TEMPLATES, [], ["client ", "address "]),
    "birth_date": (
        [],
        _DATE_TEMPLATES,
        ["born on ", "DOB: ", "geboren am ", "date of birth "],
    ),
    "secret": (
        ["AKIA#" + "$" * 15, "ghp_#" + "*" * 35, "sk-#" + "*" * 31],
        _SECRET_TEMPLATES,
        ['token = "', "api_key=", "Bearer ", "secret: "],
    ),
    "password": (
        [],
        ["^###", "*" * 9 + "#", "~~~"],
        ["password: ", "pwd=", 'Passwort = "'],
    ),
    "spelled_address": (_OBFUSCATED_EMAIL_TEMPLATES, [], ["email ", "write to "]),
    "name": (
        [],
        ["^ ^", "^ ^ ^"],
        ["Mr. ", "Dear ", "my name is ", "Frau ", "Patient: "],
    ),
}
_NON_PII_PREFIXES = [
    "order ",
    "invoice no. ",
    "commit ",
    "serial: ",
    "released ",
    "sha256=",
]
_HARD_NEGATIVE_TEMPLATES = [
    "!#:!#:!#",
    "19##-20##",
    "##.##",
    "### ### ### bytes",
    "## #### ### ## ####",
    "##### ##### #####",
    "#### #### #### #### ####",
    "###.##.##.###.#",
    "~" * 6,
    "^" + "~" * 5,
    "~-~-~-~-~-20##",
    "https://~.org/~/~/~/####",
    "~: ~~",
    "~=~##",
    "~ (at) ~.#",
]


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate `n_examples` rows of `text` annotated with its PII `spans`."""
    rng = random.Random(seed)
    return create_literal_df(
        spark, [_generate_example(rng) for _ in range(n_examples)], ANNOTATED_SCHEMA
    )


def _generate_example(rng: random.Random) -> tuple[str, list[tuple]]:
    kind, (unambiguous, ambiguous, pii_prefixes) = rng.choice(
        list(_PII_TEMPLATES.items())
    )
    cases = [
        (True, unambiguous + ambiguous, pii_prefixes),
        (True, unambiguous + ambiguous, pii_prefixes),
        (True, unambiguous, [""]),
        (False, ambiguous, ["", "~: "]),
        (False, ambiguous, _NON_PII_PREFIXES),
        (False, _HARD_NEGATIVE_TEMPLATES, [""]),
    ]
    if kind in ("payment_number", "local_number", "national_id"):
        cases.append((False, unambiguous, _NON_PII_PREFIXES))
    if kind == "payment_number":
        cases.append((True, unambiguous[:2], ["##.###.## ", "#" * 7 + " "]))
    is_pii, templates, prefixes = rng.choice([case for case in cases if case[1]])
    before = _fill_template("~ " * rng.randrange(6) + rng.choice(prefixes), rng)
    template = rng.choice(templates)
    value = _fill_template(template.rstrip("LM"), rng)
    value = {"L": _with_luhn_digit, "M": _with_mod97_digits}.get(template[-1], str)(
        value
    )
    after = _fill_template(rng.choice(["", " ~ ~", ", ~", '" ~', "\n^ ~"]), rng)
    span = kind, len(before), len(before) + len(value)
    return before + value + after, [span] if is_pii else []


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol not in "~^":
            return rng.choice(_ALPHABETS.get(symbol, symbol))
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return word.capitalize() if symbol == "^" else word

    return "".join(map(expand_symbol, template))


def _with_luhn_digit(number: str) -> str:
    digits = [int(digit) for digit in reversed(number[:-1]) if digit.isdigit()]
    total = sum(sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits))
    return f"{number[:-1]}{-total % 10}"


def _with_mod97_digits(account: str) -> str:
    rotated = (account[4:] + account[:4]).replace(" ", "")
    remainder = int("".join(str(int(character, 36)) for character in rotated)) % 97
    return f"{account[:2]}{98 - remainder:02d}{account[4:]}"
