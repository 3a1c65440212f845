"""Synthetic labelled findings, for training until reviewed findings from a real corpus exist.

Every value is randomly generated in the public format of a credential or of a common false
positive. None is or ever was a real secret.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from random import Random

from tablelens.llm.secret_candidates import CONTEXT_CHARS, CONTEXT_KEYWORDS

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"

# Prefix, alphabet and length of API keys issued by well-known services.
_TOKEN_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("ASIA", string.ascii_uppercase + "234567", 16),
    ("AIza", _BASE62 + "_-", 35),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62, 20),
    ("xoxb-", _BASE62 + "-", 50),
    ("sk_live_", _BASE62, 24),
    ("sk-", _BASE62, 48),
    ("hf_", string.ascii_letters, 34),
    ("eyJ", _BASE62 + "_-.", 140),
)

_SECRET_NAMES = """password passwd pwd db_password DB_PASSWORD secret client_secret SECRET_KEY token
    TOKEN access_token authToken api_key apiKey API_KEY private_key credentials""".split()
_ASSIGNMENTS = (
    ("=", ""),
    (" = ", ""),
    (": ", ""),
    (' = "', '"'),
    ("='", "'"),
    ('": "', '",'),
)
_PLACEHOLDER_FORMATS = ("<{}>", "${{{}}}", "${}", "{{{{{}}}}}", "%({})s")

_SETTINGS_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/values.yaml",
    "app/settings.py",
)
_SAMPLE_PATHS = (
    "README.md",
    "docs/setup.md",
    "tests/test_login.py",
    "examples/client.js",
)
_GENERATED_PATHS = ("package-lock.json", "go.sum", "CHANGELOG.md", "static/app.min.js")
_NEUTRAL_PATHS = ("", "", "src/main.py", "forum", "web", "notes.txt")


def generate_synthetic_findings(
    dictionary: Sequence[str], n_each: int = 2_000
) -> Iterator[tuple[str, str, str, str, bool]]:
    """Yield ``n_each`` examples per class as (path, before, value, after, is_secret) tuples."""
    generator = _ExampleGenerator(sorted(dictionary))
    for _ in range(n_each):
        yield *generator.embedded(generator.secret(), _SETTINGS_PATHS), True
        yield *generator.embedded(
            generator.false_alarm(), _SAMPLE_PATHS + _GENERATED_PATHS
        ), False


class _ExampleGenerator:
    """Generates random values with their immediate context, as (prefix, value, suffix) tuples."""

    def __init__(self, dictionary: Sequence[str]) -> None:
        self._dictionary = dictionary
        self._random = Random(0)

    def secret(self) -> tuple[str, str, str]:
        choice = self._random.choice
        randint = self._random.randint
        prefix, alphabet, length = choice(_TOKEN_FORMATS)
        token = prefix + self._draw(alphabet, length)
        key = self._draw(
            choice([_HEX, _HEX.upper(), _BASE62, _BASE64]), randint(12, 64)
        )
        password = self._draw(_BASE62 + choice(["", "!#%&*+-_"]), randint(8, 24))
        mostly_digits = self._draw(_HEX[: randint(10, 16)], randint(10, 24))
        weak_password = f"{self._words(1).title()}{randint(1, 9999)}{choice('!#$*')}"
        return choice(
            [
                *map(
                    self._assigned,
                    (token, key, key, password, mostly_digits, weak_password),
                ),
                *[("", token, "")] * 3,
                ("Authorization: Bearer ", self._draw(_BASE62, randint(20, 64)), ""),
                (
                    f"{choice(['postgres', 'https', 'amqp'])}://{self._words(1)}:",
                    password,
                    "@host/",
                ),
                (
                    "PRIVATE KEY-----\n",
                    self._draw(_BASE64, randint(64, 400)),
                    "\n-----END",
                ),
            ]
        )

    def false_alarm(self) -> tuple[str, str, str]:
        choice = self._random.choice
        randint = self._random.randint
        digest = self._draw(
            choice([_HEX, _HEX, _HEX.upper()]), choice([24, 32, 40, 64])
        )
        uuid = "-".join(self._draw(_HEX, length) for length in (8, 4, 4, 4, 12))
        name = self._words(randint(1, 3), "_")
        slug = f"{self._words(randint(3, 6), choice('-_/'))}{choice(['', '-'])}{randint(1, 2030)}"
        placeholders = [
            choice("xX*.0") * randint(6, 40),
            (choice([string.digits, string.ascii_lowercase, _HEX]) * 4)[
                : randint(6, 40)
            ],
            f"{choice(CONTEXT_KEYWORDS['sample'])}{choice('_-')}{choice(_SECRET_NAMES)}",
            choice(_PLACEHOLDER_FORMATS).format(choice([name, name.upper()])),
            choice(["self.{}", "os.{}[", "{}(", "get_{}()", "config.{}", "{}"]).format(
                name
            ),
            self._words(randint(1, 3), " ").title().replace(" ", ""),
        ]
        id_prefix = choice(CONTEXT_KEYWORDS["identifier"]) + choice(
            [" ", ": ", "=", "256:", '": "']
        )
        return choice(
            [
                *map(self._assigned, placeholders),
                *[
                    (id_prefix, value, "")
                    for value in (digest, uuid, self._draw(_BASE64, 43) + "=")
                ],
                *[
                    ("", value, "")
                    for value in (digest, uuid, slug, slug.title().replace("_", ""))
                ],
                ("", self._draw(string.digits, randint(20, 30)), ""),
                ("", f"sk-{self._words(3, '-')}", ""),
                (
                    "https://example.",
                    f"com/{self._words(1)}/{choice([slug, digest, uuid])}",
                    "",
                ),
                ("data:image/png;base64,", self._draw(_BASE64, randint(64, 400)), ""),
            ]
        )

    def embedded(
        self, example: tuple[str, str, str], likely_paths: Sequence[str]
    ) -> tuple[str, ...]:
        """Add random context and a path. Any path is possible, with a bias to ``likely_paths``."""
        choice, (prefix, value, suffix) = self._random.choice, example
        mixed_paths = _SETTINGS_PATHS + _SAMPLE_PATHS + _GENERATED_PATHS
        before = (
            self._words(choice([0, 3, 10])) + choice([" ", " ", "\n", ". "]) + prefix
        )
        after = (
            suffix + choice([" ", " ", "\n", ", "]) + self._words(choice([0, 3, 10]))
        )
        path = choice(choice([likely_paths, mixed_paths, _NEUTRAL_PATHS]))
        return path, before[-CONTEXT_CHARS:], value, after[:CONTEXT_CHARS]

    def _assigned(self, value: str) -> tuple[str, str, str]:
        """Build an assignment. The value may be uppercased or, if unquoted, gain punctuation."""
        choice = self._random.choice
        (opening, closing), value = choice(_ASSIGNMENTS), choice(
            [value] * 7 + [value.upper()]
        )
        punctuation = "" if closing else choice(".!?*#)") * choice([0, 0, 0, 1, 2, 3])
        return choice(_SECRET_NAMES) + opening, value + punctuation, closing

    def _draw(self, alphabet: str, length: int) -> str:
        return "".join(self._random.choices(alphabet, k=length))

    def _words(self, n: int, separator: str = " ") -> str:
        return separator.join(self._random.choices(self._dictionary, k=n))
