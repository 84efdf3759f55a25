"""Synthetic annotated sentences to bootstrap a span model when no labelled data is available.

Values are generated by filling templates with random characters, with or without a preceding cue.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    isnotnull,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    substring,
    transform,
    try_mod,
    when,
    xxhash64,
)

from minutegauge.llm.frames import nested_literal

# Template placeholders for a digit, a nonzero digit, a hexadecimal digit and a letter.
_PLACEHOLDERS = {
    "#": "0123456789",
    "%": "123456789",
    "^": "0123456789abcdef",
    "~": "aeilnorstu",
}

_NO_CUE = ["", "~~~ ", "~~~~~, ", "~~~~. "]
_NUMERIC_PREFIXES = ["%# ", "~~~ % "]
_EMAIL_CUES = ["email ", "e-mail: ", "write to ", "contact "]
_IP_CUES = ["IP ", "host ", "client address: ", "login from "]
_CARD_CUES = ["card ", "Visa ", "credit card number: ", "card no. ", "Karte "]
_PHONE_CUES = ["phone: ", "Tel. ", "call me on ", "mobile ", "fax "]
_OTHER_CUES = [
    "order ",
    "invoice no. ",
    "ISBN ",
    "serial: ",
    "tracking number ",
    "ref ",
    "ID ",
]

_GROUPED_CARDS = ["%### #### #### ####", "%###-####-####-####", "%###.####.####.####"]
# Numbers that card networks publish for testing, which pass the Luhn check.
_VALID_CARDS = ["4012888888881881", "5555 5555 5555 4444", "5105-1051-0510-5100"]
_LONG_NUMBERS = [
    "%###############",
    "%##############",
    "%############",
    "3### ###### #####",
]
_CLEAR_PHONES = ["(%##) ###-####", "%##-###-####", "%##.###.####", "(0%#) #### ####"]
_VAGUE_PHONES = [
    "%#########",
    "0%## ######",
    "0%# #### ####",
    "0%#/#######",
    "+%# ### ###",
]

# Each entry is (kind, prefixes, value templates). A kind of None marks a hard negative example.
_EXAMPLE_TEMPLATES = [
    (
        "email",
        _NO_CUE + _EMAIL_CUES,
        [
            "~~~~ [at] ~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~~~.org",
            "~~~~~ at ~~~~ dot net",
            "~~~~## AT ~~~~~ DOT ~~~ DOT edu",
            "~~~~~~ @ ~~~~~.de",
            "~~~~[at]~~~~[dot]~~~~",
        ],
    ),
    (
        None,
        _NO_CUE,
        ["~~~~ at the dot ~~~~~~", "%# @ %.##", "~~ at ~~~~.~~~ dot ~~~~", "~ @ ~.~"],
    ),
    (
        "ip",
        _NO_CUE + _IP_CUES,
        [
            "2^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
            "2^^^:^^^::^^^^:^^",
            "fe80::^^^:^^^^:^^^^:^^^",
        ],
    ),
    (
        None,
        _NO_CUE + _IP_CUES,
        ["1#:3#:2#", "%:%#:%", "^^:^^:^^:^^:^^:^^", "add::", "%::%"],
    ),
    (
        None,
        _NO_CUE + ["version ", "build "],
        ["%.#.%###.#", "9##.%#.%##.%", "%#.3##.%#.%#"],
    ),
    ("card", _NUMERIC_PREFIXES, _VALID_CARDS),
    ("card", _CARD_CUES, _GROUPED_CARDS + _LONG_NUMBERS),
    (None, _NO_CUE + _OTHER_CUES, _GROUPED_CARDS + _LONG_NUMBERS),
    (
        None,
        _NO_CUE,
        ["19## 19## 20## 20##", "% %# %## %# % %## %#", "978-#-###-#####-#"],
    ),
    ("phone", _NO_CUE + _NUMERIC_PREFIXES + _PHONE_CUES, _CLEAR_PHONES),
    ("phone", _PHONE_CUES, _VAGUE_PHONES),
    (None, _NO_CUE + _OTHER_CUES, _VAGUE_PHONES),
    (None, _OTHER_CUES, ["%##-###-####", "~~-%##-###-####", "%##-###-####-##"]),
    (
        None,
        _NO_CUE,
        ["%## ### ###", "%#.###.###", "20######", "+%.##", "19##-20##", "^a########f"],
    ),
]


def generate_synthetic_examples(spark: SparkSession, count: int = 4200) -> DataFrame:
    """Generate `count` rows of (`text`, `spans`), each a sentence with at most one PII span."""
    cases = [
        {"kind": kind, "leads": prefixes, "shapes": templates}
        for kind, prefixes, templates in _EXAMPLE_TEMPLATES
    ]
    schema = "array<struct<kind: string, leads: array<string>, shapes: array<string>>>"
    case = nested_literal(cases, schema)[col("id") % len(cases)]
    prefix = concat(lit("~~~~ ~~ ~~~~~~ "), _choose_by_hash(case["leads"], 1))
    suffix = _choose_by_hash(array(*map(lit, [" ~~~ ~~~~~.", ". ~~~~", ", ~~", ""])), 2)
    parts_df = spark.range(0, count, numPartitions=1).select(
        case["kind"].alias("kind"),
        _fill_template(prefix, 3).alias("opening"),
        _fill_template(_choose_by_hash(case["shapes"], 4), 5).alias("value"),
        _fill_template(suffix, 6).alias("closing"),
    )
    start = length("opening")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return parts_df.select(
        concat("opening", "value", "closing").alias("text"),
        array_compact(array(when(isnotnull("kind"), span))).alias("spans"),
    )


def _choose_by_hash(choices: Column, seed: int) -> Column:
    return choices[pmod(xxhash64("id", lit(seed)), size(choices))]


def _fill_template(template: Column, seed: int) -> Column:
    def fill_placeholder(char: Column, position: Column) -> Column:
        choices = coalesce(
            nested_literal(_PLACEHOLDERS, "map<string, string>")[char], char
        )
        index = try_mod(
            F.abs(F.hash("id", position, lit(seed)) % 5040), length(choices)
        )
        return substring(choices, index + 1, 1)

    return array_join(transform(split(template, ""), fill_placeholder), "")
