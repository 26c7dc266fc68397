"""Synthetic labelled examples for training the PII tagger on unannotated corpora.

Synthetic names, addresses, ID numbers and secrets are injected into excerpts of the corpus itself,
along with hard negatives that resemble PII. The tagger thus learns what this corpus's ordinary
text looks like, and that a bare surname is a name only if its document has introduced it.
"""

import random
import re
import string
from collections.abc import Sequence

from bandledger.llm import pii_words as lists

# Phrase templates. Each placeholder is filled with PII of that kind, or with a word from a list.
NAME_TEMPLATES = (
    *["{title} {name}", "{title} {surname}", "{filler} {title} {surname}"] * 10,
    *(f"{cue} {{any_name}}" for cue in lists.GREETINGS),
    *(
        f"{cue}: {{name}}"
        for cue in ("Name", "From", "To", "Cc", "Author", "Contact", "Attn")
    ),
    *(
        f"{cue} {{name}}"
        for cue in ("name is", "I am", "this is", "named", "signed", "with", "by")
    ),
    *["{role} {any_name}", "{name} {deed}", "{dealing} {name}", "{known_name}"] * 4,
    *["{filler} {name} {filler}", "{filler} {name}", "{name}", "{filler} {other_name}"]
    * 6,
    *[
        "{opener} {name} {deed}",
        "{known_given} {deed}",
        "{Role} {name}",
        "in {year} {name}",
    ]
    * 2,
    *(f"{cue} {{name}}" for cue in ("to", "from", "for", "by", "and", "with") * 2),
    *[
        "{filler}. {name}",
        "{filler}. {other_name}",
        "{other_name}",
        "{topic} {other_name}",
    ]
    * 4,
    "{role}, {name}, {filler}",
    "{Role}: {name}",
    "{name}, {filler} {role}",
    "{name}, who {deed}",
    "{name}, {digit}{digit},",
    "{known_name}'s {noun}",
    "{known_name} and {other_name}",
    "{dealing} {known_given}",
)
DETAIL_TEMPLATES = (
    "{address}",
    "lives at {address}",
    "Address: {address}",
    "SSN {id_number}",
    "SSN: {id_number}",
    "passport {id_number}",
    "passport number {id_number}",
    "account number {id_number}",
    "{access_key}",
    *(
        f"{cue}{separator}{quote}{{secret}}{quote}"
        for cue in ("password", "token", "api_key", "secret")
        for separator, quote in ((" = ", '"'), (": ", ""), ("=", ""))
    ),
)
STREET_TEMPLATES = (
    *(
        f"{{number}} {{word}} {suffix}"
        for suffix in "Street Avenue Road Lane Drive Way St Ave".split()
    ),
    "{number} Rue {word}",
    "Calle {word} {number}",
    "{word} Straße {number}",
)
# Organisations, places, job titles and dates, including in contexts where a name could appear.
NON_PERSON_TEMPLATES = (
    *(
        f"{{filler}} {{{kind}}} {{filler}}"
        for kind in ("body", "place", "label", "calendar") * 2
    ),
    *(
        f"{cue} {{{kind}}}"
        for cue in ("at", "the", "of", "from")
        for kind in ("body", "label")
    ),
    *(f"{cue} {{{kind}}}" for cue in ("in", "near") for kind in ("place", "word")),
    *(
        f"{cue} {{label}}"
        for cue in ("Dear", "Regards,\n", "From:", "{dealing}", "{opener}")
    ),
    *["{opener} {filler}", "{opener} {noun}", "{Noun} {filler}", "{opener} {deed}"] * 2,
    "Dear {Noun}",
    "{body} {deed}",
    "{label} {deed}",
    "{label}: {number}",
    "{body}'s {noun}",
    "{opener} {calendar}",
    "{place}, {place}",
    "in {word} {word}",
    "{filler}. {word}",
    "the {word} {body}",
    "{word} {digit}.{digit}",
)
# Other capitalised words and numbers that are not PII, or that the regex patterns handle.
HARD_NEGATIVE_TEMPLATES = (
    "{word}",
    "in {word}",
    "the {word} {word}",
    "the {word} {word} {word}",
    "{heading}",
    "{shout}",
    *["{stutter}", "| {word} | {word} |"] * 2,
    "{word} License, Version {digit}.{digit}",
    "{letters} {letters}-{letters} {digit}.{digit}",
    "Copyright (c) {year} {word}",
    "Chapter {number}",
    "page {number}",
    "{number} {word}",
    "in {year}",
    "{year}-0{digit}-1{digit}",
    "{long_number}",
    "order {long_number}",
    "{year} {year} {year} {year}",
    "{year}-{year}-{year}-{year}",
    "{number}.{number}.{number}.{number}",
    "+{digit} ({number}) {number}-{year} {word}",
    "info.{number}@host{digit}.example.org",
    "commit {hex}",
    "checksum: {hex}",
)

PADDING_TEMPLATES = ("", "{filler} ", "{ordinary} ", "{ordinary} {filler} ")

_FIELD_WORD_LISTS = {
    "title": lists.TITLES,
    "role": lists.ROLES,
    "deed": lists.SUBJECT_VERBS,
    "dealing": lists.OBJECT_VERBS,
    "place": lists.PLACES,
    "calendar": lists.CALENDAR_WORDS,
    "noun": lists.NOUNS,
    "opener": lists.SENTENCE_STARTERS,
    "filler": lists.FILLERS,
}

Span = tuple[str, int, int]


def inject_synthetic_examples(
    base_text: str, seed: int, dictionary: Sequence[str] = ()
) -> tuple[str, list[Span]]:
    """Insert synthetic phrases between words and return the text and its (kind, start, end) PII spans."""
    rng = random.Random(seed)
    base_text = base_text[:1].upper() + base_text[1:]
    corpus_words = re.findall(r"[^\W\d_]{5,12}", base_text)
    non_name_templates = rng.choices(HARD_NEGATIVE_TEMPLATES, k=rng.randint(0, 3))
    non_name_templates += rng.choices(NON_PERSON_TEMPLATES, k=rng.randint(0, 5))
    non_name_templates += rng.choices(DETAIL_TEMPLATES, k=rng.choice((0, 0, 1, 2)))
    non_name_templates += ["{topic}"] * rng.choice((0, 0, 1, 3))
    topic = {
        "topic": (
            None,
            rng.choice(corpus_words or dictionary or lists.NOUNS).capitalize(),
        )
    }
    phrases = [(template, topic) for template in non_name_templates]
    for name_template in rng.choices(NAME_TEMPLATES, k=rng.randint(0, 4)):
        person = {
            field: ("name", name)
            for field, name in _generate_person(rng, corpus_words).items()
        }
        can_repeat = base_text and re.search("{(sur|known_)?name}", name_template)
        num_repeats = rng.choice((0, 1, 2)) if can_repeat else 0
        phrases += [(name_template, person | topic)]
        phrases += [
            (template, person)
            for template in rng.choices(("{surname}", "{family}"), k=num_repeats)
        ]

    pieces = [(word, None) for word in re.findall(r"\S+\s*", base_text + " ")]
    for template, bindings in phrases:
        separator = rng.choice((" ", " ", " ", ", ", ". ", ".\n"))
        position, (prefix, suffix) = rng.randint(0, len(pieces)), rng.choices(
            PADDING_TEMPLATES, k=2
        )
        pieces.insert(
            position,
            (prefix * bool(position) + template + separator + suffix, bindings),
        )

    text, spans = "", []
    for piece, bindings in pieces:
        for literal, field, *_ in (
            string.Formatter().parse(piece) if bindings else [(piece, None)]
        ):
            text += literal
            if field:
                kind, value = bindings.get(field) or _generate_field_value(
                    field, rng, dictionary
                )
                spans += [(kind, len(text), len(text) + len(value))] if kind else []
                text += value
    return text, spans


def _generate_person(rng: random.Random, corpus_words: list[str]) -> dict[str, str]:
    stem = rng.choice(lists.SYLLABLES).capitalize() + rng.choice(lists.SYLLABLES)
    known_surname = rng.choice(lists.SURNAMES)
    derived_surname = stem + rng.choice(lists.NAME_ENDINGS)
    corpus_given, corpus_surname = (
        rng.choice(corpus_words or [_generate_word(rng)]).capitalize() for _ in range(2)
    )
    surname = rng.choice(
        (known_surname, derived_surname, corpus_surname, _generate_word(rng))
    )
    known_given = rng.choice(lists.GIVEN_NAMES)
    given = rng.choice((known_given, corpus_given, _generate_word(rng)))
    middle = rng.choice([""] * 9 + [rng.choice(lists.GIVEN_NAMES) + " "])
    return {
        "surname": surname,
        "family": surname + "s" * (len(surname) > 6),
        "known_given": known_given,
        "known_name": f"{known_given} {surname}",
        "name": f"{given} {middle}{surname}",
        "any_name": rng.choice((given, f"{given} {surname}")),
        "other_name": f"{_generate_word(rng)} {rng.choice((derived_surname, _generate_word(rng)))}",
    }


def _generate_word(rng: random.Random) -> str:
    suffix = rng.choice(("", rng.choice(string.ascii_lowercase)))
    return (
        "".join(rng.choices(lists.SYLLABLES, k=rng.randint(2, 4))).capitalize() + suffix
    )


def _generate_label(rng: random.Random, dictionary: Sequence[str]) -> str:
    synthetic_nouns = [
        _generate_word(rng) + suffix for suffix in rng.choices(lists.NOUN_ENDINGS, k=2)
    ]
    extra_words = dictionary or synthetic_nouns
    pools = [rng.choice((lists.ADJECTIVES, lists.NOUNS, extra_words))]
    pools += rng.choices(
        (lists.NOUNS, lists.NOUNS, extra_words), k=rng.choice((1, 1, 2))
    )
    return " ".join(map(rng.choice, pools)).title()


def _generate_field_value(
    field: str, rng: random.Random, dictionary: Sequence[str]
) -> tuple[str | None, str]:
    """Return a template field's PII kind (``None`` for non-PII) and a random value for it."""

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    digits = string.digits
    hex_digits = string.digits + "abcdef"
    match field:
        case "address":
            street_template = rng.choice(STREET_TEMPLATES)
            return field, street_template.format(
                number=rng.randint(1, 2000), word=_generate_word(rng)
            )
        case "id_number":
            id_format = rng.choice(("000-00-0000", "A00000000", "0000000000"))
            letter = rng.choice(string.ascii_uppercase)
            return field, re.sub("0", lambda _: rng.choice(digits), id_format).replace(
                "A", letter
            )
        case "secret":
            alphabet = rng.choice((hex_digits, string.ascii_letters + digits))
            return field, random_string(alphabet, 6, 24) + rng.choice(
                digits
            ) + random_string(alphabet, 6, 24)
        case "access_key":
            return "secret", "K" + random_string(
                string.ascii_uppercase + digits, 19, 31
            )
        case "ordinary":
            return None, rng.choice(dictionary or [_generate_word(rng).lower()])
        case "label":
            return None, _generate_label(rng, dictionary)
        case "body":
            label_words = _generate_label(rng, dictionary).split()
            prefixes = (_generate_word(rng), rng.choice(lists.PLACES), *label_words)
            return None, f"{rng.choice(prefixes)} {rng.choice(lists.ENTITY_SUFFIXES)}"
        case _ if field.lower() in _FIELD_WORD_LISTS:
            word = rng.choice(_FIELD_WORD_LISTS[field.lower()])
            return None, word.capitalize() if field.istitle() else word
        case "heading" | "shout":
            heading = " ".join(_generate_word(rng) for _ in range(rng.randint(4, 12)))
            return None, heading.upper() if field == "shout" else heading
        case "stutter":
            separator = rng.choice((" ", ", ", ". "))
            word = rng.choice(
                (_generate_word(rng), rng.choice(lists.FILLERS).capitalize())
            )
            return None, separator.join([word] * rng.randint(2, 12))
    return (
        None,
        {
            "word": _generate_word(rng),
            "letters": random_string(string.ascii_uppercase, 2, 4),
            "digit": random_string(digits, 1, 1),
            "number": random_string(digits, 1, 3),
            "year": random_string(digits, 4, 4),
            "long_number": random_string(digits, 5, 19),
            "hex": random_string(hex_digits, 7, 40),
        }[field],
    )
