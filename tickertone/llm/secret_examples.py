"""Synthetic training data for the secret tagger: random credentials and hard negatives in realistic contexts.

Real secrets are too rare to train on, and storing a labelled dataset of them would be a security risk.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

# In the templates below, <alphabet min-max> expands to that many random characters and <word> to a random word.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "digits": digits,
    "lower": ascii_lowercase,
    "base32": ascii_uppercase + "234567",
    "base36": ascii_lowercase + digits,
    "base62": ascii_letters + digits,
    "base64": ascii_letters + digits + "+/",
    "url64": ascii_letters + digits + "-_",
    "sign": "!#$%&*@",
}

# Well-known credential formats, labelled as secrets regardless of context.
CREDENTIALS = (
    "AKIA<base32 16-16>",
    "ASIA<base32 16-16>",
    "AIza<url64 35-35>",
    "ghp_<base62 36-36>",
    "gho_<base62 36-36>",
    "glpat-<url64 20-20>",
    "hf_<base62 34-34>",
    "npm_<base62 36-36>",
    "sk-<base62 32-48>",
    "sk_live_<base62 24-32>",
    "xoxb-<digits 11-13>-<digits 11-13>-<base62 24-24>",
    "SG.<url64 22-22>.<url64 43-43>",
    "eyJ<url64 17-33>.eyJ<url64 30-90>.<url64 43-43>",
    "<lower 2-4>_<base62 20-40>",
    "<base62 20-64>",
    "<base64 40-64>",
    "<hex 24-64>",
)
# Values that can only be identified as secrets from their context.
PASSWORDS = (
    "<base62 8-20>",
    "<base36 10-32>",
    "<HEX 32-40>",
    "<Word><digits 2-4>",
    "<word><digits 1-4>",
    "<base62 4-8><sign 1-1><base62 3-8>",
    "<Word><sign 1-1><digits 2-4>",
)
HARD_NEGATIVES = (
    "<hex 8-8>-<hex 4-4>-<hex 4-4>-<hex 4-4>-<hex 12-12>",
    "<hex 6-12>",
    "<digits 1-19>",
    "<base32 2-3>-<digits 3-8>",
    "<digits 4-4>-<digits 2-2>-<digits 2-2>T<digits 2-2>:<digits 2-2>Z",
    "v<digits 1-1>.<digits 1-2>.<digits 1-2>",
    "<digits 1-3>.<digits 1-3>.<digits 1-3>.<digits 1-3>",
    "+<digits 1-2> (<digits 3-3>) <digits 3-3>-<digits 4-4>",
    "<word>.<word><digits 0-2>@<word><digits 0-1>.org",
    "https://<word>.org/<word>/<digits 2-6>/<word>-<word>",
    "/<word>/<Word>/<word>_<digits 1-4>.txt",
    "<word><Word><Word><Word>",
    "<word>_<word>_<word>",
    "<WORD>_<WORD>",
    "<WORD><WORD><WORD>",
    "<word><word><word><word>",
    "<word>-<word>",
    "<word><digits 1-3>",
    "<word>",
    "<Word>",
    "<word><Word><Word><Word><digits 1-2>",
    "<Word><Word><digits 1-3><Word>",
    "<Word><Word><Word>V<digits 1-1>",
    "<word>_<word><digits 1-3>_<word>",
    "<Word>_<Word>_<digits 4-4>",
    "<word><digits 1-4>@<word>.com",
)

SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "passphrase",
    "secret",
    "token",
    "api_key",
    "apiKey",
    "access_key",
    "auth",
    "private_key",
    "secret_key",
    "client_secret",
    "credential",
    "DB_PASSWORD",
    "AUTH_TOKEN",
    "SECRET_ACCESS_KEY",
)
NON_SECRET_NAMES = (
    "name",
    "user",
    "host",
    "port",
    "id",
    "version",
    "path",
    "url",
    "date",
    "email",
    "phone",
    "title",
    "type",
    "region",
    "timeout",
    "request_id",
    "fileName",
    "LOG_LEVEL",
    "<word>",
)
ASSIGNMENTS = (
    '{name} = "{value}"',
    "{name} = '{value}'",
    "{name} = {value}",
    "{name}={value}",
    '{name}="{value}"',
    "{name}: {value}",
    '"{name}": "{value}",',
    "export {name}={value}",
    "--{name} {value}",
    "the {name} is {value}",
)
MENTIONS = ("{value}", "{value}", "{value}.", "{value},", '"{value}"', "({value})")
SECRET_CONTEXTS = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "postgres://<word>:{value}@<word>.org/<word>",
    "<{name}>{value}</{name}>",
)
# Sentences that mention a secret without containing its value.
NON_SECRET_CONTEXTS = (
    "the {name} is <word> and <word>",
    "your {name} was <word>",
    "a {name} <word> <word>",
    "{name}: ${{<WORD>}}",
)
KEY_FILE = "-----BEGIN PRIVATE KEY-----\n{value}\n-----END PRIVATE KEY-----"
KEY_BODY = "MII<base64 61-61>\n<base64 64-64>\n<base64 20-64>"

_PLACEHOLDER = re.compile(r"<(\w+)(?: (\d+)-(\d+))?>")


class Example(NamedTuple):
    """A text labelled with the start and end offsets of each secret in it."""

    text: str
    spans: list[tuple[int, int]]


class ExampleGenerator:
    """Generates random statements, filling word placeholders from the corpus ``words``."""

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self.random = Random(seed)
        self._words = [*words, *filter(str.isalpha, NON_SECRET_NAMES)]

    def _fill(self, *templates: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            if match[1] in ALPHABETS:
                length = self.random.randint(int(match[2]), int(match[3]))
                return "".join(self.random.choices(ALPHABETS[match[1]], k=length))
            word = self.random.choice(self._words)
            return {
                "word": word.lower(),
                "Word": word.capitalize(),
                "WORD": word.upper(),
            }[match[1]]

        return _PLACEHOLDER.sub(expand_placeholder, self.random.choice(templates))

    def statement(self) -> Example:
        """Generate one secret or hard negative with its surrounding context."""
        is_secret, contexts, names, values = self.random.choices(
            *zip(*_WEIGHTED_EXAMPLE_KINDS)
        )[0]
        prefix, _, suffix = (
            self._fill(*contexts)
            .format(name=self._fill(*names), value="\0")
            .partition("\0")
        )
        value = self._fill(*values)
        return Example(
            prefix + value + suffix,
            [(len(prefix), len(prefix) + len(value))] if is_secret else [],
        )


# Each entry is ((is_secret, context templates, name templates, value templates), sampling weight).
_WEIGHTED_EXAMPLE_KINDS = (
    ((True, ASSIGNMENTS, SECRET_NAMES, CREDENTIALS), 10),
    ((True, ASSIGNMENTS, SECRET_NAMES, PASSWORDS), 26),
    ((True, MENTIONS, SECRET_NAMES, CREDENTIALS), 16),
    ((True, SECRET_CONTEXTS, SECRET_NAMES, CREDENTIALS + 3 * PASSWORDS), 6),
    ((True, (KEY_FILE,), SECRET_NAMES, (KEY_BODY,)), 2),
    ((False, ASSIGNMENTS, NON_SECRET_NAMES, HARD_NEGATIVES), 20),
    ((False, MENTIONS, NON_SECRET_NAMES, HARD_NEGATIVES), 30),
    ((False, NON_SECRET_CONTEXTS, SECRET_NAMES, ("",)), 6),
)


def join_examples(examples: Sequence[Example], separator: str) -> Example:
    spans, offset = [], 0
    for example in examples:
        spans += [(start + offset, end + offset) for start, end in example.spans]
        offset += len(example.text) + len(separator)
    return Example(separator.join(example.text for example in examples), spans)
