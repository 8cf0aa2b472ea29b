"""Generate labelled sentences containing synthetic PII or similar-looking non-PII values.

In a template, ``#`` stands for a digit, ``%`` for a hex digit, ``^`` for an uppercase letter or
digit, ``*`` for a letter or digit, ``~`` for a word and ``&`` for a number up to 255. ``>`` stands
for an uppercase letter, ``<`` for a lowercase one, ``?`` for either and ``$`` for an unaccented word.
"""

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import map_column
from marquee.llm.pii.candidates import NON_PII_KEYWORDS, PII_KEYWORDS, iban_remainder
from marquee.llm.pii.redaction import SPANS_DDL, spans_to_arrow
from marquee.llm.pii.strict import KINDS, Span, passes_luhn

# Formats that are PII even without a context keyword.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        *("~@~.~", "~.##@~#.~.~", "~_~+~@~-~.~"),
        *("~ [at] ~ [dot] ~", "~(at)~.~", "~ at ~ dot ~"),
    ),
    "ip": (
        "&.&.&.&",
        ":".join(["%%%%"] * 8),
        "2%%%:%%%::%%%%:%%",
        "fe80::%%%:%%%%:%%%%:%%%%",
    ),
    "card": (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        *("+# (###) ###-####", "+## ## #### ####", "+## # ## ## ## ##", "+###########"),
        *("(###) ###-####", "###-###-####", "###.###.####", "1-###-###-####"),
        *("0# ## ## ## ##", "0## #### ####", "0### #######", "0##/#######"),
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB##^^^^##############",
        "ES##" + " ####" * 5,
    ),
    "secret": (
        "AKIA" + "^" * 16,
        "ghp_" + "*" * 36,
        "sk-" + "*" * 32,
        "sk_live_" + "*" * 24,
    ),
}
# Formats that are PII only after a PII keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ("#" * 13, "#" * 15, "#" * 19),
    "phone": ("##########", "###-####", "### ### ###", "### ### ####"),
    "ssn": ("#########", "### ## ####"),
    "secret": ("%" * 32, "%" * 40, "%" * 64, "*" * 18),
}
# Formats that are non-PII only after a non-PII keyword.
_HARD_NEGATIVE_TEMPLATES = ("#" * 16, "#.#.#.#", "###-###-####")
_NON_PII_TEMPLATES = (
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/2#/20##",
        "19##-20##",
        "20##-0#-2# 1#:3#:0#",
        "1#:2#:4#",
    ),
    *(
        "#.#.#",
        "##.#.####.###",
        "#.##.#.#.##",
        "3##.4##.5##.6##",
        "##.######",
        "#######.##",
    ),
    *("# ### ###", "##.###.###", "#######", "########", "#" * 12, "#" * 22),
    *(
        "978-#-###-#####-#",
        "## ## ### # ## #### ##",
        "19## 19## 20## 20## 20##",
        "# # # # # # # #",
    ),
    *(
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        "~-~-~-20##",
        "~/~/~#/~",
        "~_~_~_#",
        "~~~#",
    ),
    *(
        "^^##^^^^^^^^^^",
        "AB## #### #### ##",
        "~ at #.##",
        "~ @ #.##",
        "~@#.#.#",
        "a::b",
    ),
)
# Secrets without digits, and long words and identifiers that are not PII even after a keyword.
_ALPHA_SECRET_TEMPLATES = tuple(
    fmt.replace("^", ">").replace("*", "?") for fmt in _UNAMBIGUOUS_TEMPLATES["secret"]
)
_ALPHA_TOKEN_TEMPLATES = tuple("?" * length for length in (16, 18, 24, 32, 40))
_LONG_WORD_TEMPLATES = (
    *(
        first + rest * length
        for first, rest in ("<<", "><", ">>")
        for length in (15, 17, 19)
    ),
    *("$>$>$", ">$>$>$", "$-$-$", "$-$-$-$", ">$->$->$", "$/$/$", "$_$_$", "sk-$-$"),
    ">>>>>>_>>>>>>_>>>",
)
_PREFIX_TEMPLATES = ("", "~ ", "~ ~ ~ ", "~ ~, ", "~ ~.\n", "~ | ", "~ ~: ")
_KEYWORD_SEPARATORS = (" ", ": ", ". ", "=", ' = "', " ~ ", " ~ ~ ")
_SUFFIX_TEMPLATES = ("", ".", " ~ ~", " ~", ", ~", ".\n~", '" ~', "!! ~")
_EXTRA_VALUE_PROBABILITY = 0.2
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
    ">": string.ascii_uppercase,
    "<": string.ascii_lowercase,
    "?": string.ascii_letters,
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate short sentences as ``text``, labelled with their PII ``spans``.

    The first ``count`` cover all kinds; another ``count // 3`` contain a long token without digits.
    """

    def generate_row(row_id: str) -> tuple[str, list[Span]]:
        generate = (
            _generate_example if int(row_id) < count else _generate_wordlike_example
        )
        return generate(Random(f"{seed}/{row_id}"))

    def generate_batch(row_ids: pa.Array) -> list[pa.Array]:
        texts, spans = zip(*map(generate_row, row_ids.to_pylist()))
        return [pa.array(texts), spans_to_arrow(spans)]

    output_schema = f"text string, spans {SPANS_DDL}"
    row_ids = spark.range(count + count // 3)
    return map_column(
        row_ids, F.col("id").cast("string"), generate_batch, output_schema, keep=[]
    )


def _generate_example(random: Random) -> tuple[str, list[Span]]:
    kind = random.choice(KINDS)
    is_pii = random.random() < 0.5
    has_keyword = random.random() < 0.5
    text = _fill_template(random.choice(_PREFIX_TEMPLATES), random)
    if has_keyword:
        text += random.choice(PII_KEYWORDS[kind] if is_pii else NON_PII_KEYWORDS)
        text += _fill_template(random.choice(_KEYWORD_SEPARATORS), random)

    spans = []
    if is_pii:
        templates = _UNAMBIGUOUS_TEMPLATES[kind] + (
            _AMBIGUOUS_TEMPLATES.get(kind, ()) if has_keyword else ()
        )
        while True:
            value = _with_check_digits(
                kind, _fill_template(random.choice(templates), random), random
            )
            spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value
            if random.random() > _EXTRA_VALUE_PROBABILITY:
                break
            text += random.choice((" ", " ", ", ", "\n"))
            kind = random.choice((kind, random.choice(KINDS)))
            templates = _UNAMBIGUOUS_TEMPLATES[kind]
    else:
        templates = sum(
            _AMBIGUOUS_TEMPLATES.values(),
            _NON_PII_TEMPLATES + (_HARD_NEGATIVE_TEMPLATES * 2 if has_keyword else ()),
        )
        text += _fill_template(random.choice(templates), random)
    return text + _fill_template(random.choice(_SUFFIX_TEMPLATES), random), spans


def _generate_wordlike_example(random: Random) -> tuple[str, list[Span]]:
    is_pii = random.random() < 0.5
    has_keyword = random.random() < 0.75
    text = _fill_template(random.choice(_PREFIX_TEMPLATES), random)
    if has_keyword:
        text += random.choice(PII_KEYWORDS["secret"]) + _fill_template(
            random.choice(_KEYWORD_SEPARATORS), random
        )
    secret_templates = _ALPHA_SECRET_TEMPLATES + (
        _ALPHA_TOKEN_TEMPLATES if has_keyword else ()
    )
    value = _fill_template(
        random.choice(secret_templates if is_pii else _LONG_WORD_TEMPLATES), random
    )
    spans = [Span("secret", len(text), len(text) + len(value))] if is_pii else []
    return (
        text + value + _fill_template(random.choice(_SUFFIX_TEMPLATES), random),
        spans,
    )


def _fill_template(template: str, random: Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(
                random.choices(string.ascii_lowercase + "éüñ", k=random.randint(2, 9))
            )
        if char == "&":
            return str(random.randrange(256))
        return random.choice(_PLACEHOLDER_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))


def _with_check_digits(kind: str, value: str, random: Random) -> str:
    """Set valid check digits on IBANs and some card numbers.

    Other card numbers are left uncorrected, since a mistyped one still leaks most of the real one.
    """
    if kind == "card" and random.random() < 0.6:
        return next(
            filter(passes_luhn, (value[:-1] + digit for digit in string.digits))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:]):02}{value[4:]}"
    return value
