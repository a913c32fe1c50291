"""Generate tagger training data by injecting synthetic names, secrets and personal numbers into real text."""

import re
import string
from random import Random

from loanloom.llm.skip_chain import Span

EXCERPT_WORDS = 40

# Templates that introduce an entity in English, German, French and Spanish; {} is the entity placeholder.
CUE_TEMPLATES = {
    "name": (
        *(
            "Mr. {}",
            "Mrs. {}",
            "Ms. {}",
            "Dr. {}",
            "Prof. {}",
            "Dear {},",
            "my name is {}",
            "signed by {}",
            "Name: {}",
        ),
        *(
            "Regards, {}",
            "Herr {}",
            "Frau {}",
            "Monsieur {}",
            "Madame {}",
            "Señor {}",
            "Señora {}",
            "me llamo {}",
        ),
    ),
    "secret": (
        'token = "{}"',
        'api_key = "{}"',
        "secret={}",
        "password: {}",
        "password is {}",
        "Bearer {}",
        "Passwort: {}",
    ),
    "number": (
        "SSN {}",
        "SSN: {}",
        "passport {}",
        "account number {}",
        "phone: {}",
        "Tel. {}",
        "call me at {}",
        "IBAN {}",
    ),
}
# Templates for negative examples: similar-looking strings in non-sensitive contexts.
DECOY_TEMPLATES = {
    "name": ("{}", "in {}", "the {}", "is {}", "by {}", "Note: {}", "see {},"),
    "secret": ("{}", "commit {}", "checksum: {}", 'version = "{}"', "id={}"),
    "number": ("{}", "order {}", "order number {}", "total: {}", "at {}", "ISBN {}"),
}
# Personal number formats, where 9 is any digit and A is any uppercase letter.
NUMBER_FORMATS = (
    "999-99-9999",
    "999-999-9999",
    "999 999 9999",
    "9999999999",
    "A99999999",
    "AA99999999999999999999",
)
# Fraction of names, secrets and repeated name mentions generated without uppercase letters or digits.
UNMARKED_SHARE = 0.2
# Scripts without letter case: Hebrew, Arabic and Hangul.
CASELESS_ALPHABETS = (
    "אבגדהוזחטיכלמנסעפצקרשת",
    "ابتثجحخدذرزسشصضطعفقكلمنهوي",
    "김이박최정민서준지현우영수",
)

_SECRET_PATTERN = re.compile(r"(?=[a-zA-Z]*+[0-9])[a-zA-Z0-9]{20}")


def inject_mentions(words: list[str], rng: Random) -> tuple[str, list[Span]]:
    """Inject one entity and one decoy into an excerpt of ``words``, and return the text and the entity's spans.

    Each appears once in a template and may be repeated without context, so only a skip edge can disambiguate the
    bare mentions. Words that may be real secrets are dropped, since they would be labelled as non-sensitive.
    """
    start = rng.randrange(max(1, len(words) - EXCERPT_WORDS))
    excerpt = words[start : start + EXCERPT_WORDS]
    segments = [
        ("{}", word, None)
        for word in excerpt
        if len(word) < 100 and not _SECRET_PATTERN.search(word)
    ]
    for templates in (CUE_TEMPLATES, DECOY_TEMPLATES):
        entity_type = rng.choices(
            list(CUE_TEMPLATES), [len(cues) for cues in CUE_TEMPLATES.values()]
        )[0]
        value = _generate_entity(entity_type, rng)
        label = entity_type if templates is CUE_TEMPLATES else None
        variants = [value, *value.split()] if entity_type == "name" else [value]
        bare_mentions = [
            ("{}", rng.choice(variants)) for _ in range(rng.choice([0, 0, 1, 1, 2, 3]))
        ]
        if entity_type == "name":
            bare_mentions = [
                (
                    template,
                    variant.lower() if rng.random() < UNMARKED_SHARE else variant,
                )
                for template, variant in bare_mentions
            ]
        for template, mention in [
            (rng.choice(templates[entity_type]), value),
            *bare_mentions,
        ]:
            segments.insert(rng.randint(0, len(segments)), (template, mention, label))

    text, spans = "", []
    for template, mention, label in segments:
        prefix, suffix = template.split("{}")
        if label:
            spans.append(Span(label, len(text + prefix), len(text + prefix + mention)))
        text += f"{prefix}{mention}{suffix} "
    return text, spans


def _generate_entity(entity_type: str, rng: Random) -> str:
    if entity_type != "number" and rng.random() < UNMARKED_SHARE:
        alphabet = (
            rng.choice(CASELESS_ALPHABETS)
            if entity_type == "name" and rng.random() < 0.3
            else string.ascii_lowercase
        )
        sizes = [(3, 10)] * rng.randint(1, 2) if entity_type == "name" else [(6, 16)]
        return " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(*size))) for size in sizes
        )
    if entity_type == "name":
        sizes = [rng.randint(3, 10) for _ in range(rng.randint(1, 2))]
        return " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=size)).capitalize()
            for size in sizes
        )
    if entity_type == "secret":
        alphabet = rng.choice(
            [string.hexdigits[:16], string.ascii_letters + string.digits]
        )
        return "".join(
            rng.choices(alphabet, k=rng.choice([7, 11, 19, 31, 39]))
        ) + rng.choice(string.digits)
    placeholder_alphabets = {"9": string.digits, "A": string.ascii_uppercase}
    return "".join(
        rng.choice(placeholder_alphabets.get(char, char))
        for char in rng.choice(NUMBER_FORMATS)
    )
