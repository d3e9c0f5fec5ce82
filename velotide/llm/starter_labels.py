"""Small labelled datasets for bootstrapping the URL and secret models until you have reviewed examples of your own.

All rows are synthetic, generated from word lists and templates with a fixed seed. None of the credentials are real.
"""

from __future__ import annotations

import string
import uuid
from random import Random

from pyspark.sql import DataFrame, SparkSession

from velotide.llm.frames import create_literal_table

# Topics that training corpora usually exclude: gambling, pornography, drug spam, scams, piracy and advertising.
_UNWANTED_TOPICS = """
    casino poker bets betting slots jackpot lottery roulette porn xxx adult escort sexcam nude viagra cialis pills
    steroids payday giveaway replica phishing malware spam warez keygen torrent ads adserver tracker popunder
    clickbait backlinks
""".split()
# Promotional words common on such sites, followed by topics of benign sites.
_SPAM_WORDS = "free cheap win best hot buy bonus live online top club now".split()
_ORDINARY_TOPICS = """
    news library museum university science history recipes garden travel weather health council school journal
    archive wiki docs forum music books film sports cycling transit energy finance law maps photos software
    research nature language theatre radio market design roads downloads education
""".split()
_SUBDOMAINS = ["", "", "www.", "m.", "blog.", "shop.", "cdn."]
_SUFFIXES = (
    "com org net info io de fr es co.uk example.com example.net example.org".split()
)
_SECTIONS = [
    "",
    "",
    "/en",
    "/de",
    "/fr",
    "/es",
    "/page",
    "/article",
    "/2021/05",
    "/category",
]

_BASE62 = string.ascii_letters + string.digits
_SECRET_NAMES = "token api_key apiKey secret client_secret SECRET_KEY access_token auth_token private_key".split()
_PASSWORD_NAMES = "password passwd DB_PASSWORD pwd".split()
_HARMLESS_NAMES = "commit revision sha256 md5 checksum digest hash etag request_id uuid order invoice".split()
_SYSTEMS = "mail queue cache billing search backup storage gateway webhook database admin staging".split()
_ASSIGNMENTS = [
    ('{} = "', '"'),
    ("{}=", ""),
    ("{}: ", ""),
    ('"{}": "', '",'),
    ("{} = '", "'"),
    ("the {} is ", "."),
]
_CODE_WORDS = "user service request handler config data manager report image release client factory event".split()
_SHORT_WORDS = "is to of at by on for not get set per add with from next half text thread length bytes dst ctx".split()
_PLACEHOLDERS = [
    *"YOUR_API_KEY_HERE your-token-here <your-password> ${SECRET_KEY} {{token}} changeme placeholder".split(),
    *"xxxxxxxxxxxxxxxxxxxx ******** os.environ[ process.env.API_KEY getPassword() required string".split(),
    *"settings.SECRET_KEY insert_access_token_here REPLACE_WITH_YOUR_SECRET [SECRET] [REDACTED]".split(),
]
_ORDINARY_PATHS = [
    "",
    "",
    "",
    "src/main.py",
    "app/.env",
    "config/settings.yml",
    "notes.txt",
    "docs/setup.md",
]
_SAMPLE_PATHS = ["tests/test_login.py", "spec/fixtures/user.json", "examples/client.js"]
_GENERATED_PATHS = [
    "package-lock.json",
    "go.sum",
    "yarn.lock",
    "static/app.min.js",
    "icons/logo.svg",
]


def generate_labelled_urls(spark: SparkSession, n_rows: int = 3000) -> DataFrame:
    """Generate `url` and `blocked` rows. A third contain an unwanted topic in the host or, less often, the path."""
    random = Random(0)
    rows = (
        {"url": _random_url(random, i % 3 == 0), "blocked": i % 3 == 0}
        for i in range(n_rows)
    )
    return create_literal_table(spark, rows, "url string, blocked boolean")


def generate_labelled_findings(
    spark: SparkSession, n_rows: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate `value`, `before`, `after`, `path` and `is_secret` rows: half credentials, half false positives."""
    random = Random(seed)

    def generate_finding(is_secret: bool) -> dict:
        value, (before, after), path = (
            _random_credential if is_secret else _random_false_positive
        )(random)
        before = f"{_random_prose(random)} {before}"
        after = f"{after} {_random_prose(random)}"
        return {
            "value": value,
            "before": before,
            "after": after,
            "path": path,
            "is_secret": is_secret,
        }

    schema = "value string, before string, after string, path string, is_secret boolean"
    return create_literal_table(
        spark, (generate_finding(i % 2 == 0) for i in range(n_rows)), schema
    )


def _random_url(random: Random, blocked: bool) -> str:
    def generate_slug(is_unwanted: bool) -> str:
        topic = random.choice(
            _UNWANTED_TOPICS
            if is_unwanted
            else [random.choice(_ORDINARY_TOPICS), _random_pseudoword(random)]
        )
        extra_words = random.choice(
            [
                [],
                [random.choice(_SPAM_WORDS)],
                [random.choice(_ORDINARY_TOPICS)],
                [_random_pseudoword(random)],
            ]
        )
        return random.choice(["-", "-", ""]).join(
            random.sample([topic, *extra_words], 1 + len(extra_words))
        )

    topic_in_path = blocked and random.random() < 0.25
    host = f"{random.choice(_SUBDOMAINS)}{generate_slug(blocked and not topic_in_path)}.{random.choice(_SUFFIXES)}"
    page = (
        generate_slug(topic_in_path)
        if topic_in_path or random.random() < 0.5
        else random.randrange(10 ** random.randint(1, 6))
    )
    return f"https://{host}{random.choice(_SECTIONS)}/{page}{random.choice(['', '/', '.html', '.php'])}"


def _random_credential(random: Random) -> tuple[str, tuple[str, str], str]:
    draw = random.random()
    path = random.choice(_ORDINARY_PATHS)
    if draw < 0.45:
        return (
            _random_token(random),
            random.choice(
                [_random_assignment(random, _SECRET_NAMES)] * 9 + [("Bearer ", "")]
            ),
            path,
        )
    if draw < 0.7:
        words = _random_pseudoword(random).capitalize() + random.choice(
            ["", _random_pseudoword(random)]
        )
        memorable_password = f"{words}{random.randrange(10 ** random.randint(1, 4))}{random.choice(['', '!', '#', '$'])}"
        password = random.choice(
            [
                memorable_password,
                _random_string(random, _BASE62 + "!#$%", random.randint(8, 20)),
            ]
        )
        return (
            password,
            random.choice(
                [_random_assignment(random, _PASSWORD_NAMES)] * 3
                + [("db://admin:", "@host/db")]
            ),
            path,
        )
    if draw < 0.75:
        return _random_string(random, _BASE62, random.randint(32, 48)), ("", ""), path
    context = random.choice(
        [
            _random_assignment(random, [*_SECRET_NAMES, "access_key_id", "value"]),
            ("", ""),
        ]
    )
    return (
        _random_service_key(random),
        context,
        random.choice([path, *_SAMPLE_PATHS[:1]]),
    )


def _random_false_positive(random: Random) -> tuple[str, tuple[str, str], str]:
    draw = random.random()
    path = random.choice(_ORDINARY_PATHS)
    neutral_context = random.choice(
        [("", ""), ("", ""), ("self.", "()"), _random_assignment(random, _CODE_WORDS)]
    )
    if draw < 0.12:
        return _random_token(random), _random_assignment(random, _HARMLESS_NAMES), path
    if draw < 0.24:
        number = _random_string(random, string.digits, random.randint(16, 24))
        grouped_digits = "-".join(
            _random_string(random, string.digits, 4) for _ in range(4)
        )
        return (
            random.choice(
                [_random_hex(random), _random_uuid(random), number, grouped_digits]
            ),
            neutral_context,
            path,
        )
    if draw < 0.32:
        previous_line = f"{_random_env_var_name(random, _SECRET_NAMES + _PASSWORD_NAMES)}={_random_pseudoword(random)}\n"
        name = _random_env_var_name(
            random, _SECRET_NAMES + _PASSWORD_NAMES + _CODE_WORDS
        )
        return (
            name + random.choice(["=", ""]),
            (random.choice([previous_line, "export "]), ""),
            path,
        )
    if draw < 0.64:
        return (
            _random_identifier(random, random.randint(16, 36)),
            random.choice([neutral_context] * 5 + [("key in ", "")]),
            path,
        )
    if draw < 0.88:
        call = f"{_random_identifier(random, 3)}({random.choice(['', '1', _random_identifier(random, 4)])})"
        code_snippets = [
            call,
            f"self.{_random_identifier(random, 4)}",
            _random_identifier(random, random.randint(6, 24)),
        ]
        placeholder = random.choice(
            [
                *random.choices(_PLACEHOLDERS, k=3),
                *code_snippets,
                random.choice(_ORDINARY_TOPICS),
            ]
        )
        return (
            placeholder,
            _random_assignment(random, _SECRET_NAMES + _PASSWORD_NAMES),
            path,
        )
    if draw < 0.92:
        return (
            f"com/{random.choice(_CODE_WORDS)}/{_random_token(random)}",
            ("https://cdn.site.", ""),
            path,
        )
    if draw < 0.96:
        return _random_token(random), neutral_context, random.choice(_GENERATED_PATHS)
    return (
        _random_token(random),
        _random_assignment(random, _SECRET_NAMES),
        random.choice(_SAMPLE_PATHS),
    )


def _random_identifier(random: Random, min_length: int) -> str:
    """Generate an identifier in a random code or URL naming style; long ones may include a number."""
    words = []
    while sum(map(len, words)) < min_length:
        words.append(
            random.choice(
                [
                    *map(random.choice, (_CODE_WORDS, _SHORT_WORDS, _SHORT_WORDS)),
                    _random_pseudoword(random),
                ]
            )
        )
    if min_length >= 16 and random.random() < 0.25:
        words.insert(
            random.randint(1, len(words)),
            random.choice(["2", "32", "64", "256", "2019"]),
        )
    pascal_case = "".join(map(str.capitalize, words))
    mixed_case = [
        pascal_case,
        f"_{pascal_case}",
        words[0] + pascal_case[len(words[0]) :],
        pascal_case + "IO",
    ]
    delimited = [
        *(separator.join(words) for separator in "_-/"),
        "_".join(words).upper(),
    ]
    return random.choice([*mixed_case * 2, *delimited, pascal_case.upper()])


def _random_service_key(random: Random) -> str:
    """Generate a fake credential in the published format of one of several services."""
    prefix = random.choice(["ghp_", "glpat-", "sk_live_", "sk-", "hf_"])
    pem_boundary = "-----{} RSA PRIVATE KEY-----"
    key_lines = [
        _random_string(random, _BASE62 + "+/", 64) for _ in range(random.randint(1, 6))
    ]
    return random.choice(
        [
            "AKIA" + _random_string(random, string.ascii_uppercase + "234567", 16),
            "AIza" + _random_string(random, _BASE62 + "_-", 35),
            prefix + _random_string(random, _BASE62, random.randint(20, 48)),
            f"xoxb-{_random_string(random, string.digits, 12)}-{_random_string(random, _BASE62, 24)}",
            f"eyJ{_random_string(random, _BASE62, 33)}.eyJ{_random_string(random, _BASE62, 60)}.{_random_string(random, _BASE62 + '_-', 43)}",
            "\n".join(
                [pem_boundary.format("BEGIN"), *key_lines, pem_boundary.format("END")]
            ),
        ]
    )


def _random_token(random: Random) -> str:
    alphabet = random.choice(
        [_BASE62, _BASE62 + "+/", string.ascii_lowercase + string.digits]
    )
    return random.choice(
        [
            _random_hex(random),
            _random_uuid(random),
            *[_random_string(random, alphabet, random.randint(16, 64))] * 2,
        ]
    )


def _random_assignment(random: Random, names: list[str]) -> tuple[str, str]:
    before, after = random.choice(_ASSIGNMENTS)
    return (
        before.format(
            random.choice(names)
            if random.random() < 0.6
            else _random_env_var_name(random, names)
        ),
        after,
    )


def _random_env_var_name(random: Random, names: list[str]) -> str:
    """Generate an environment variable name that ends with one of `names`."""
    return "_".join(
        [*random.sample(_SYSTEMS, random.randint(1, 2)), random.choice(names)]
    ).upper()


def _random_hex(random: Random) -> str:
    return _random_string(random, "0123456789abcdef", random.choice([24, 32, 40, 64]))


def _random_uuid(random: Random) -> str:
    return str(uuid.UUID(int=random.getrandbits(128), version=4))


def _random_prose(random: Random) -> str:
    return " ".join(
        random.choice([random.choice(_ORDINARY_TOPICS), _random_pseudoword(random)])
        for _ in range(3)
    )


def _random_pseudoword(random: Random) -> str:
    """Generate a pronounceable nonsense word."""
    onsets = [*"bcdfghklmnprstvw", "br", "ch", "sh", "st", "th", "tr"]
    syllables = (
        random.choice(onsets) + random.choice("aeiou")
        for _ in range(random.randint(2, 4))
    )
    return "".join(syllables) + random.choice(["", *"nrst"])


def _random_string(random: Random, alphabet: str, length: int) -> str:
    return "".join(random.choices(alphabet, k=length))
