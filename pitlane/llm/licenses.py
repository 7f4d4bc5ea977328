"""Licence scan: notice phrases and identifier tags, and licence expressions."""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Notice phrases, as lower-case words, and the label of each.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further phrases that name a licence.
MORE_NOTICES = {
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "gnu free documentation license": "gfdl",
    "artistic license": "artistic",
    "zlib license": "zlib",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
}
#: Identifiers of licences and exceptions; other words in an expression are prose.
IDENTIFIER = re.compile(
    r"(?:[al]?gpl|gfdl|mpl|epl|eupl|cddl|osl|afl|ecl|apache|artistic|bsl|ofl|zpl|lppl|psf|php)-\d[\d.]*(?:-only|-or-later)?\+?"
    r"|bsd-\d-clause(?:-[a-z]+)*|0bsd|cc0-1\.0|cc-by(?:-nc)?(?:-sa|-nd)?-\d\.\d|mit(?:-0)?|isc|unlicense|zlib|wtfpl|ncsa|x11"
    r"|postgresql|openssl|ms-[pr]l|python-2\.0|(?:documentref-[a-z0-9.-]+:)?licenseref-[a-z0-9.-]+|[a-z0-9.+-]+-exception(?:-[\d.]+)?"
)
#: The words of an ``SPDX-License-Identifier:`` tag.
TAG = "spdx license identifier"
TAGGED = re.compile(rb"spdx-license-identifier:[ \t*/#>\"'-]*")
#: A parenthesis or a name in an expression, with nothing attached that would change the name.
TOKEN = re.compile(rb"[ \t]*([()]|[a-z0-9.+:-]++(?![\w\x80-\xff]|/[a-z0-9]))")
PERMISSIVE = frozenset({"mit", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "isc", "cc-by-4.0", "cc0-1.0", "unlicense"})
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
#: Bytes that are no part of a word become spaces; bytes from 0x80 on are.
WORDS_ONLY = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))

SCAN = """n_words bigint, notices array<struct<phrase: string, label: string, word: bigint>>,
    expressions array<struct<expression: string, licenses: array<string>, permitted: boolean>>"""


def postfix(expression: str) -> list[str] | None:
    """A licence expression in postfix order (shunting-yard): ``with`` binds before
    ``and``, ``and`` before ``or``. None if it is not well formed."""
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in re.findall(r"[()]|[^\s()]+", expression.lower()):
        if token == "(":
            if not operand_next:
                return None
            waiting.append(token)
        elif token == ")" or token in PRECEDENCE:
            if operand_next:
                return None
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE.get(token, 0):
                out.append(waiting.pop())
            if token != ")":
                waiting.append(token)
                operand_next = True
            elif not waiting:
                return None
            else:
                waiting.pop()
        elif operand_next and re.fullmatch(r"[a-z0-9.+:-]+", token):
            out.append(token)
            operand_next = False
        else:
            return None
    if operand_next or "(" in waiting:
        return None
    return out + waiting[::-1]


def leading_expression(text: bytes, start: int = 0) -> str:
    """The longest well-formed expression of known licences from ``start`` on in a
    lower-case text, within its line; empty if there is none. What follows is ignored."""
    end, depth, operand_next, at = start, 0, True, start
    while match := TOKEN.match(text, at):
        token, at = match[1].decode(), match.end()
        name = token.rstrip(".:-")  # the end of a sentence is no part of a name
        if token == "(" and operand_next:
            depth += 1
        elif token == ")" and not operand_next and depth:
            depth -= 1
        elif token in PRECEDENCE and not operand_next:
            operand_next = True
        elif operand_next and IDENTIFIER.fullmatch(name):
            operand_next = False
            at -= len(token) - len(name)
        else:
            break
        if not operand_next and not depth:
            end = at
        if name != token:
            break
    return text[start:end].decode().strip()


def permits(steps: list[str], allowed: frozenset[str]) -> bool:
    """Whether a postfix licence expression can be met with ``allowed`` licences. An
    exception (``with``) only widens what its licence grants."""
    stack: list[bool] = []
    for step in steps:
        if step in PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            stack.append({"or": left or right, "and": left and right, "with": left}[step])
        else:
            stack.append(step.removesuffix("+") in allowed)
    return stack[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **MORE_NOTICES, TAG: ""}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def _scan(text: bytes | None, automaton: ahocorasick.Automaton, allowed: frozenset[str]) -> dict:
    lowered = (text or b"").lower()
    words = lowered.translate(WORDS_ONLY).split()
    # One character for each byte, so that positions agree and nothing is re-encoded.
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    notices, expressions, tagged, at, word = [], [], False, 0, 0
    hits = [(end + 1 - len(phrase) - 2, phrase, label) for end, (phrase, label) in automaton.iter(line)]
    for start, phrase, label in sorted(hits, key=lambda hit: (hit[0], -len(hit[1]))):
        longer = start == at and notices  # a longer phrase that starts here says more
        word, at = word + line.count(" ", at, start), start
        tagged |= phrase == TAG
        if phrase != TAG and (phrase in NOTICES or not longer):
            notices.append({"phrase": phrase, "label": label, "word": word})
    for match in TAGGED.finditer(lowered) if tagged else ():
        expression = leading_expression(lowered, match.end())
        if steps := postfix(expression):
            names = sorted({s for s in steps if s not in PRECEDENCE})
            expressions.append({"expression": expression, "licenses": names, "permitted": permits(steps, allowed)})
    return {"n_words": len(words), "notices": notices, "expressions": expressions}


def license_scan(text: Column, allowed: frozenset[str] = PERMISSIVE) -> Column:
    """A struct per text: its number of words, every notice phrase with its label and
    the place of its first word (from 0), and every well-formed tagged licence
    expression with its licences and whether ``allowed`` licences can meet it.

    Words are runs of ASCII letters, digits and any non-ASCII characters, after
    A-Z are lower-cased; a phrase counts wherever its words follow each other,
    whatever stands between them. Null and empty texts have no words, notices or
    expressions.
    """
    ready: list[ahocorasick.Automaton] = []

    @F.arrow_udf(SCAN)
    def scan(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(_automaton())
        found = [_scan(t, ready[0], allowed) for t in texts.cast(pa.large_binary()).to_pylist()]
        return pa.array(found, RETURNS)

    return scan(text)


RETURNS = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(pa.struct({"phrase": pa.string(), "label": pa.string(), "word": pa.int64()})),
        "expressions": pa.list_(
            pa.struct({"expression": pa.string(), "licenses": pa.list_(pa.string()), "permitted": pa.bool_()})
        ),
    }
)
