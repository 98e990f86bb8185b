"""Synthetic training data for the secret tagger: corpus prose with secrets and hard negatives.

Real secrets must not be collected as training data, so each one is randomly generated in a common
format. The surrounding prose teaches the tagger what is normal in the corpus.
"""

import uuid
from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

HEX = digits + "abcdef"
ALPHANUMERIC = ascii_letters + digits
BASE64 = ALPHANUMERIC + "+/"
URL_SAFE = ALPHANUMERIC + "-_"

# The prefixes, alphabets and lengths of widely used credentials.
TOKEN_FORMATS = (
    ("AKIA", ascii_uppercase + digits, 16),
    ("ASIA", ascii_uppercase + digits, 16),
    ("AIza", URL_SAFE, 35),
    ("ghp_", ALPHANUMERIC, 36),
    ("glpat-", URL_SAFE, 20),
    ("hf_", ascii_letters, 34),
    ("npm_", ALPHANUMERIC, 36),
    ("sk-", ALPHANUMERIC, 48),
    ("sk_live_", ALPHANUMERIC, 24),
    ("", BASE64, 40),
    ("", ALPHANUMERIC, 32),
    ("", HEX, 32),
    ("", HEX, 40),
)
# Common key names for secret and non-secret values, and templates for assigning them.
SECRET_NAMES = (
    "password passwd pwd pass passphrase secret token apikey api_key apiKey access_key auth "
    "auth_token client_secret private_key secret_key credential DB_PASS API_TOKEN"
).split()
NON_SECRET_NAMES = (
    "name user username host port id request_id path url version date email title type label "
    "color timeout region LOG_LEVEL className"
).split()
ASSIGNMENTS = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}",',
    "--{} {}",
)
SECRET_PHRASES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "the password is {}",
    "postgres://admin:{}@db.example/main",
    "https://user:{}@host.example",
)
# Common separators between identifiers in source code.
CODE_SEPARATORS = (
    *" ._-/*=([\n",
    ", ",
    ": ",
    " = ",
    " + ",
    ")\n    ",
    "], ",
    ' "',
    '" ',
    "('",
    "') ",
)
# English stop words, as a fallback for a corpus with no prose.
FALLBACK_PROSE = (
    "The a an of to in is was and or that this it for with on as by not from."
)
EXCERPT_WORDS = 40

# A text as a list of (segment, is_secret) pairs.
Parts = list[tuple[str, bool]]


class ExampleGenerator:
    """Generates synthetic training examples from ``prose``, deterministically for a given seed."""

    def __init__(self, prose: Sequence[str], seed: int):
        self.random = Random(seed)
        self.prose = [
            text.split(" ") for text in [*prose, FALLBACK_PROSE] if text.strip()
        ]

    def examples(self, count: int) -> Iterator[tuple[str, list[tuple[int, int]]]]:
        """Yield ``count`` texts, each with the byte ranges of its secrets."""
        weights = {
            self._article: 0.55,
            self._code: 0.2,
            self._settings: 0.2,
            self._key: 0.05,
        }
        for build_parts in self.random.choices(
            list(weights), list(weights.values()), k=count
        ):
            text, spans = b"", []
            for part, is_secret in build_parts():
                start, text = len(text), text + part.encode()
                spans += [(start, len(text))] * is_secret
            yield text.decode(), spans

    def _article(self) -> Parts:
        sep = self.random.choice("  \n")
        return [
            (self._excerpt() + sep, False),
            *self._insert(),
            (sep + self._excerpt(), False),
        ]

    def _code(self) -> Parts:
        before = self._statements()
        after = self._statements()
        return [(before + "\n", False), *self._insert(), ("\n" + after, False)]

    def _statements(self) -> str:
        separators = self.random.choices(
            CODE_SEPARATORS, k=self.random.randrange(EXCERPT_WORDS)
        )
        return "".join(self._identifier() + sep for sep in separators)

    def _identifier(self) -> str:
        word = self._word()
        letter = self._draw(ascii_letters, 1)
        camel_case = word[:4].title() + self._word().title()
        name = self.random.choice(
            [word, word, word[:3], word.upper(), camel_case, letter]
        )
        return name + self._draw(digits, self.random.choice([0, 0, 0, 1, 1, 2]))

    def _settings(self) -> Parts:
        lines = range(self.random.randint(1, 6))
        return [part for _ in lines for part in [*self._insert(), ("\n", False)]]

    def _key(self) -> Parts:
        pem_label = self.random.choice(["", "RSA ", "EC ", "OPENSSH "]) + "PRIVATE KEY"
        widths = [64] * self.random.randint(1, 6) + [self.random.randint(8, 64)]
        body = "\n".join(self._draw(BASE64, width) for width in widths)
        return [
            (f"{self._excerpt()}\n-----BEGIN {pem_label}-----\n", False),
            (body, True),
            (f"\n-----END {pem_label}-----\n{self._excerpt()}", False),
        ]

    def _insert(self) -> Parts:
        """Generate a secret or non-secret value with optional context, or a keyword mention."""
        choice = self.random.choice
        secret_template = choice(ASSIGNMENTS).format(choice(SECRET_NAMES), "{}")
        non_secret_template = choice(ASSIGNMENTS).format(choice(NON_SECRET_NAMES), "{}")
        template, generate_value, is_secret = choice(
            [
                ("{}", self._token, True),
                (secret_template, self._token, True),
                (secret_template, self._password, True),
                (choice(SECRET_PHRASES), choice([self._token, self._password]), True),
                ("{}", self._harmless, False),
                ("{}", self._harmless, False),
                (non_secret_template, self._harmless, False),
                (non_secret_template, self._harmless, False),
                (
                    choice(SECRET_NAMES) + choice([" {}", " is {}", ". {}"]),
                    self._word,
                    False,
                ),
            ]
        )
        before, after = template.split("{}")
        return [(before, False), (generate_value(), is_secret), (after, False)]

    def _token(self) -> str:
        rand_str = self._draw
        tokens = [
            prefix + rand_str(alphabet, size)
            for prefix, alphabet, size in TOKEN_FORMATS
        ]
        tokens.append(
            f"xoxb-{rand_str(digits, 12)}-{rand_str(digits, 12)}-{rand_str(ALPHANUMERIC, 24)}"
        )
        tokens.append(
            f"eyJ{rand_str(URL_SAFE, 33)}.eyJ{rand_str(URL_SAFE, 60)}.{rand_str(URL_SAFE, 43)}"
        )
        return self.random.choice(tokens)

    def _password(self) -> str:
        if self.random.random() < 0.2:
            return self._word() + self._draw(digits, self.random.randint(2, 4))
        alphabet = self.random.choice(
            [ALPHANUMERIC, ascii_lowercase + digits, URL_SAFE + "!#$%&*"]
        )
        return self._draw(alphabet, self.random.randint(8, 24))

    def _harmless(self) -> str:
        word = self._word
        rand_str = self._draw
        rand_int = self.random.randrange
        generators = [
            word,
            self._identifier,
            lambda: word().upper()
            + self.random.choice(["", "!", "_" + word().upper()]),
            lambda: word() + "".join(word().title() for _ in range(rand_int(1, 5))),
            lambda: rand_str(digits, rand_int(1, 17)),
            lambda: self.random.choice("- ").join(
                rand_str(digits, rand_int(3, 5)) for _ in range(4)
            ),
            lambda: ".".join(str(rand_int(256)) for _ in range(rand_int(2, 5))),
            lambda: f"20{rand_int(10, 40)}-0{rand_int(1, 10)}-{rand_int(10, 29)}T{rand_int(10, 24)}:00:00Z",
            lambda: f"{word()}.{word()}{rand_str(digits, rand_int(5))}@{word()}.example",
            lambda: f"https://{word()}{rand_int(99)}.example/{word()}/{rand_int(9999)}?q={word()}",
            lambda: f"/{word()}/{word()}_{word()}{rand_int(10)}.{rand_str(ascii_lowercase, 3)}",
            lambda: str(uuid.UUID(int=self.random.getrandbits(128), version=4)),
            lambda: "#" + rand_str(HEX, 6),
        ]
        return self.random.choice(generators)()

    def _excerpt(self) -> str:
        words = self.random.choice(self.prose)
        start = self.random.randrange(len(words))
        return " ".join(words[start : start + self.random.randrange(EXCERPT_WORDS)])

    def _word(self) -> str:
        word = self.random.choice(self.random.choice(self.prose))
        return "".join(filter(str.isalpha, word[:12])).lower() or "item"

    def _draw(self, alphabet: str, length: int) -> str:
        return "".join(self.random.choices(alphabet, k=length))
