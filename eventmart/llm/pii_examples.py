"""Synthetic sentences with labelled spans, for training the PII detector without real labels.

Each sentence embeds a random formatted value in filler text, with or without a context keyword.
Half of the formats are PII; the rest are hard negatives, codes and numbers that resemble PII.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    create_map,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

# The character set for each format placeholder.
_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Each entry is (kind, prefixes, value formats). The kind is empty for non-PII values.
_TEMPLATE_GROUPS = (
    (
        "email",
        ("", "e-mail: ", "write to "),
        (
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~~.org",
            "~~é~.##@~~~~#.~~~~~~~.com",
            "~~~~ @ ~~~~~.net",
            "~~~~##@~~~ü~~.de",
        ),
    ),
    (
        "",
        ("", "see ", "install "),
        ("~~~~~@#.##.#", "~~~ @ ##", "~~~~@#x", "~~~~ (at) ~~~~"),
    ),
    (
        "ip",
        ("", "client ", "IP address "),
        (
            "2001:%%%:%%%%:%%%%:%%%%:%%%%:%%%:%%%%",
            "fe80::%%%%:%%%%:%%%%:%%%%",
            "2a0%:%%%%:%%::%%",
            "1##[.]##[.]#[.]1##",
            "##.1##.##[.]##",
        ),
    ),
    (
        "",
        ("", "at ", "version "),
        ("##:##:##", "#:##:##", "##.#.4##.###", "7##.###.###.###"),
    ),
    (
        "card",
        ("", "", "card number ", "Visa: "),
        (
            "#" * 16,
            "#" * 16,
            "#### #### #### ####",
            "####-####-####-####",
            "####.####.####.####",
            "3### ###### #####",
        ),
    ),
    (
        "card",
        ("card ", "charge to ", "Amex "),
        ("3" + "#" * 14, "4" + "#" * 12, "#" * 19),
    ),
    (
        "",
        ("order ", "tracking no. ", "serial: ", "id=", "0.", "/items/"),
        ("#" * 16, "#" * 15),
    ),
    (
        "",
        ("", "ISBN ", "timestamp "),
        ("978" + "#" * 10, "978-#-###-#####-#", "1" + "#" * 18),
    ),
    (
        "phone",
        ("", "call ", "Tel.: "),
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+1 (###) ###-####",
            "1-###-###-####",
            "0# ## ## ## ##",
            "+## ## #### ####",
            "+# ### ### ####",
            "0### ### ####",
            "0##/#######",
            "0#.##.##.##.##",
        ),
    ),
    ("phone", ("phone ", "mobile: ", "fax "), ("#" * 10, "#### ####", "0" + "#" * 10)),
    (
        "",
        ("", "on ", "about "),
        (
            "20##-0#-1#",
            "1#.0#.19##",
            "0#/2#/20##",
            "19##-20##",
            "1# ### ###",
            "2#.###.###",
            "20##-0#-1# 1#:##",
            "#.########",
            "4#.######",
            "## ## ## ## ## ##",
            "(19##) ###-###",
        ),
    ),
    (
        "",
        ("", "invoice ", "part "),
        ("1" + "#" * 9, "2" + "#" * 8, "20######", "5####-####"),
    ),
    ("ssn", ("", "SSN ", "social security number "), ("###-##-####",)),
    ("ssn", ("SSN: ", "social security no. "), ("#" * 9, "### ## ####")),
    (
        "iban",
        ("", "IBAN ", "bank account "),
        (
            "DE## #### #### #### #### ##",
            "GB##^^^^" + "#" * 14,
            "FR## #### #### #### #### #### ###",
        ),
    ),
    ("", ("", "tracking ", "part "), ("^^#########^^", "^^##^^^^####")),
    (
        "secret",
        ('token = "', "api_key: ", "SECRET=", 'password = "', "Bearer "),
        ("%" * 20, "%" * 32, "%" * 40, "%" * 64, "*" * 24, "*" * 40),
    ),
    (
        "secret",
        ("password=", "PASSWORD: ", '"pwd": "', "db_passwd = '"),
        ("^~~~~~##!", "~~~~~~#", "*" * 12, "%" * 16, "~~~$***_##", "*" * 21 + "/=="),
    ),
    ("", ("password: ", "Key: ", "token: "), ("~~~~~~~~", "^~~~~~.", "~~~~~~~~~~~~")),
    (
        "secret",
        ("", "", "key "),
        ("AKIA" + "^" * 16, "AKIA" + "^^#^" * 4, "ghp_" + "*" * 36, "sk-" + "*" * 44),
    ),
    (
        "secret",
        ("", "use "),
        ("sk_live_" + "*" * 24, "AIza" + "*" * 35, "xoxb-####-" + "*" * 24),
    ),
    ("", ("", "commit ", "sha256: ", 'checksum = "'), ("%" * 32, "%" * 40, "%" * 64)),
    (
        "",
        ("", "/posts/", "id: "),
        (
            "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
            "~~~~~-~~~-~~~~~~~-~~~~-20##",
            "~~~~~~_~~~~~~~~_v#_~~~~~",
        ),
    ),
)
_FILLER_WORDS = (
    "the",
    "of",
    "and",
    "it is",
    "in",
    "note",
    "und",
    "de la",
    "here.\n",
    "with",
    "(",
    "2030",
)
_SUFFIXES = (
    "",
    " and so on",
    ". Then",
    ", or",
    "\n",
    '" as',
    "!!",
    ") for",
    " 24 h",
    " 180.5 km",
)


def generate_synthetic_examples(spark: SparkSession, count: int = 6_000) -> DataFrame:
    """Generate `count` deterministic rows of `text` and its `spans` (`kind`, `start`, `end`)."""

    def choose(options: Column, salt: Column | str) -> Column:
        return options[pmod(xxhash64("id", lit(salt)), size(options)).cast("int")]

    def fill_placeholder(char: Column, index: Column) -> Column:
        return coalesce(choose(split(try_element_at(alphabets, char), ""), index), char)

    def choose_from_group(groups: list[tuple[str, ...]], salt: str) -> Column:
        return choose(
            split(choose(lit(["|".join(g) for g in groups]), "family"), "[|]"), salt
        )

    alphabets = create_map(*(lit(part) for pair in _ALPHABETS.items() for part in pair))
    kinds, prefixes, formats = map(list, zip(*_TEMPLATE_GROUPS))
    filler_words = (choose(lit(list(_FILLER_WORDS)), f"word {i}") for i in range(2))
    parts = spark.range(count, numPartitions=1).select(
        choose(lit(kinds), "family").alias("kind"),
        concat_ws(" ", *filler_words, choose_from_group(prefixes, "lead")).alias(
            "before"
        ),
        concat_ws(
            "",
            transform(
                split(choose_from_group(formats, "format"), ""), fill_placeholder
            ),
        ).alias("value"),
        choose(lit(list(_SUFFIXES)), "ending").alias("after"),
    )
    start = length("before").cast("long")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return parts.select(
        concat("before", "value", "after").alias("text"),
        F.filter(array(span), lambda s: s["kind"] != "").alias("spans"),
    )
