"""Generate synthetic labelled training examples in well-known formats for the secret tagger.

Real secrets are rare, and the rules label only the kinds they already detect. These examples cover
the other kinds, plus hard negatives that resemble them. No value here is a real credential.
"""

import base64
import random
import re
import string
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Key names that typically hold secrets, and key names that do not.
SECRET_NAMES = (
    "password passwd pwd pass passphrase secret token api_key apikey access_key secret_key"
    " private_key client_secret auth auth_token credential credentials session_key signing_key"
).split()
NON_SECRET_NAMES = (
    "name id user username host port path url version commit revision checksum etag date email"
    " title type class request_id order_id color timeout count file region model"
).split()
# Prefixes of common access token formats.
TOKEN_PREFIXES = (
    "ghp_ gho_ github_pat_ glpat- sk- sk_live_ rk_live_ AIza npm_ hf_ pypi-".split()
)
# Templates for key-value assignments, and for credentials passed without a key name.
ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    "{name} = {value}",
    '{name} = "{value}"',
    '{name}="{value}";',
    "{name}: {value}",
    '"{name}": "{value}",',
    "export {name}={value}",
    "--{name} {value}",
    "<{name}>{value}</{name}>",
    "the {name} is {value}",
    "{other} {name} is {value}.",
    "{other}={other};{name}={value};{other}={other}",
    "https://{other}.example.org/{other}?{name}={value}&{other}={other}",
)
CREDENTIAL_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "postgres://{name}:{value}@db.example.com/{name}",
    "https://{name}:{value}@{name}.example.org",
    "curl -u {name}:{value} https://{name}.example.org",
)
# Non-secret values that commonly appear in place of a secret.
PLACEHOLDERS = "null None true required ******** ${SECRET} <redacted> os.environ getToken()".split()

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = string.digits + "abcdef"


class Example(NamedTuple):
    """A text and the (start, end) span of each secret in it, as code point offsets."""

    text: str
    secrets: Sequence[tuple[int, int]] = ()


def drawn_examples(words: Sequence[str], count: int, seed: int) -> Iterator[Example]:
    """Yield short config files, and passages from ``words`` with one config line inserted."""
    generator = _ExampleGenerator(words or NON_SECRET_NAMES, seed)
    for _ in range(count):
        if generator.random() < 0.4:
            yield _concat_examples(
                [generator.line() for _ in range(generator.randint(1, 5))], "\n"
            )
        else:
            yield _concat_examples(
                [generator.passage(), generator.line(), generator.passage()],
                generator.choice("  \n"),
            )


class _ExampleGenerator(random.Random):
    """Seeded random generator of example fragments."""

    def __init__(self, words: Sequence[str], seed: int):
        super().__init__(seed)
        self._words = words
        ascii_words = (
            word
            for word in (*words, *NON_SECRET_NAMES)
            if word.isascii() and word.isalpha()
        )
        self._names = [
            word.lower() for word in ascii_words if word.lower() not in SECRET_NAMES
        ]

    def passage(self) -> Example:
        start = self.randrange(len(self._words))
        return Example(
            " ".join(self._words[start : start + self.choice((0, 3, 10, 80))])
        )

    def line(self) -> Example:
        factory_weights = {
            lambda: self._assigned(SECRET_NAMES, self._key(), is_secret=True): 5,
            lambda: self._assigned(SECRET_NAMES, self._password(), is_secret=True): 4,
            lambda: _filled(
                self.choice(CREDENTIAL_TEMPLATES),
                self._name(),
                self._key(),
                is_secret=True,
            ): 2,
            lambda: _filled(
                self.choice(CREDENTIAL_TEMPLATES[2:]),
                self._name(),
                self._password(),
                True,
            ): 2,
            lambda: _filled("{value}", "", self._token(), is_secret=True): 3,
            lambda: self._assigned(NON_SECRET_NAMES, self._token(), is_secret=True): 1,
            self._private_key: 1,
            lambda: self._assigned(
                NON_SECRET_NAMES, self._lookalike(), is_secret=False
            ): 7,
            lambda: self._assigned(
                SECRET_NAMES, self._placeholder(), is_secret=False
            ): 3,
            lambda: Example(self._lookalike()): 5,
            lambda: Example(self._link()): 3,
            lambda: Example(self.choice(SECRET_NAMES)): 1,
            self._code: 8,
        }
        return self.choices(list(factory_weights), list(factory_weights.values()))[0]()

    def _assigned(self, names: Sequence[str], value: str, is_secret: bool) -> Example:
        name = self.choice(["", "", f"{self._name()}_"]) + self.choice(names)
        styled_name = self.choice([name, name, name.upper(), name.replace("_", "-")])
        template = self.choice(ASSIGNMENT_TEMPLATES).replace('"', self.choice("'\""))
        template = re.sub("{other}", lambda _: self._name(), template)
        return _filled(template, styled_name, value, is_secret)

    def _name(self) -> str:
        return self.choice(self._names)

    def _characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def _base64(self, n_bytes: int) -> str:
        return base64.b64encode(self.randbytes(n_bytes)).decode()

    def _key(self) -> str:
        return self.choice(
            [
                self._characters(_ALPHANUMERIC, 16, 48),
                self._characters(self.choice([_HEX, _HEX.upper()]), 16, 64),
                self._base64(self.randint(15, 48)),
                self._token(),
            ]
        )

    def _password(self) -> str:
        number, symbol = self._characters(string.digits, 1, 4), self.choice(
            ["", *"!#$%&*?"]
        )
        memorable = f"{self._name().title()}{self.choice(['', symbol])}{self._name()}{number}{symbol}"
        generated = self._characters(_ALPHANUMERIC + "!#$%&*", 9, 20)
        return self.choice([memorable, self.choice(_ALPHANUMERIC) + generated])

    def _token(self) -> str:
        """Generate an access token that is recognizable as a secret from its format alone."""
        url_safe = _ALPHANUMERIC + "-_"
        body = self._characters(_ALPHANUMERIC, 20, 48)
        jwt_segments = [f"eyJ{self._characters(url_safe, 17, 60)}" for _ in range(2)]
        slack_ids = [self._characters(string.digits, 10, 13) for _ in range(2)]
        return self.choice(
            [
                *[self.choice(TOKEN_PREFIXES) + body] * 4,
                ".".join([*jwt_segments, self._characters(url_safe, 43, 43)]),
                "-".join([self.choice(["xoxb", "xoxp"]), *slack_ids, body]),
                "ASIA" + self._characters(string.ascii_uppercase + "234567", 16, 16),
            ]
        )

    def _private_key(self) -> Example:
        key_type = self.choice(["", "RSA ", "EC ", "OPENSSH "])
        lines = [self._base64(48) for _ in range(self.randint(1, 4))]
        body = "\n".join([*lines, self._base64(self.randint(6, 47))])
        pem_template = "-----BEGIN {name}PRIVATE KEY-----\n{value}\n-----END {name}PRIVATE KEY-----"
        return _filled(pem_template, key_type, body, is_secret=True)

    def _placeholder(self) -> str:
        function_call = f"{self._identifier()}({self.choice(['', self._name()])})"
        simple_values = (
            self.choice(PLACEHOLDERS),
            self._name(),
            str(self.randrange(999)),
        )
        return self.choice([*simple_values, function_call])

    def _identifier(self) -> str:
        parts = [self._name() for _ in range(self.randint(1, 4))]
        pascal_case = "".join(map(str.title, parts))
        styles = (
            pascal_case,
            pascal_case[0].lower() + pascal_case[1:],
            "_".join(parts),
            "_".join(parts).upper(),
        )
        return self.choice(styles) + self.choice(["", "", "", str(self.randrange(65))])

    def _code(self) -> Example:
        """Generate identifiers separated by punctuation, as in code, markup and garbled text."""
        parts = []
        for _ in range(self.randint(2, 6)):
            symbols = self._characters(string.punctuation, 1, 3)
            name = self.choice(
                [self._identifier(), self._identifier(), self.choice(self._words)]
            )
            separator = self.choice(
                [symbols[0], symbols[0] * 3, symbols, " = ", ": ", "."]
            )
            parts += [name, separator, self.choice(["", " "])]
        return Example("".join(parts).strip())

    def _link(self) -> str:
        """Generate a URL with an opaque id, as used for videos, shared files and short links."""
        host = f"{self._name()}.{self._name()}.{self.choice(['com', 'org', 'net'])}"
        opaque_id = self._characters(
            _ALPHANUMERIC, *self.choice([(6, 12), (6, 12), (13, 44)])
        )
        param_name = self.choice(
            [self._name()[0], self._name(), self.choice(NON_SECRET_NAMES)]
        )
        path_prefix = "".join(f"{self._name()}/" for _ in range(self.randint(0, 2)))
        id_in_path = opaque_id + self.choice(
            ["", "", f"/{self._name()}", ".png", ".html"]
        )
        extra_param = self.choice(["", f"&{self._name()}={self._name()}"])
        id_in_query = f"{self._name()}?{param_name}={opaque_id}{extra_param}"
        return f"https://{host}/{path_prefix}{self.choice([id_in_path, id_in_query])}"

    def _lookalike(self) -> str:
        first, second, third = (self._name() for _ in range(3))
        numbers = [self.randint(1, 255) for _ in range(4)]
        digit_groups = [self._characters(string.digits, 4, 4) for _ in range(4)]
        return self.choice(
            [
                first,
                self._identifier(),
                f"{first}_{second}_{numbers[0]}.{self.choice(['csv', 'py', 'png', 'tar.gz'])}",
                f"{first}.{second}{numbers[0]}@{third}{numbers[1]}.example.com",
                f"https://{first}.example.org/{second}/{digit_groups[0]}/{third}?page={numbers[0]}",
                f"/{first}/{second}{numbers[0]}/{third}",
                f"{first[:3].upper()}-{digit_groups[0]}{self.choice(string.ascii_uppercase)}",
                str(uuid.UUID(int=self.getrandbits(128))),
                self._characters(_HEX, 6, 12),
                self._characters(string.digits, 1, 16),
                self.choice(" -").join(digit_groups),
                "{}.{}.{}.{}".format(*numbers),
                "v{}.{}.{}-rc{}".format(*(number % 20 for number in numbers)),
                "20{:02}-{:02}-{:02}T{:02}:00:00Z".format(
                    *(number % 12 + 1 for number in numbers)
                ),
                f"+{numbers[0] % 50} ({digit_groups[0][:3]}) 555-{digit_groups[1]}",
            ]
        )


def _filled(template: str, name: str, value: str, is_secret: bool) -> Example:
    prefix, suffix = template.replace("{name}", name).split("{value}")
    return Example(
        prefix + value + suffix, [(len(prefix), len(prefix) + len(value))] * is_secret
    )


def _concat_examples(examples: Sequence[Example], separator: str) -> Example:
    text, secrets = "", []
    for example in examples:
        text += separator * bool(text)
        secrets += [
            (len(text) + start, len(text) + end) for start, end in example.secrets
        ]
        text += example.text
    return Example(text, secrets)
