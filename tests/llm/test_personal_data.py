import re

import numpy as np

from sheetwise.llm.personal_data import find_personal_data, luhn, redact_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": True, "ip": all(int(p) <= 255 for p in text.split(".")) if kind == "ip" else True,
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def by_patterns(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text or "") if valid(kind, m[0])]


# All addresses and numbers are made up; the card numbers are published test numbers.
TEXTS = ["mail a.b@c-d.example.org, or é x@y@z.example", "a@b.c@d.e", "1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.02.3.4",
         "4111 1111 1111 1111 then 4111-1111-1111-1112", "call +49 (30) 123-4567. or +1 2 3", "+1+49 30 1234567", "", None, "@", "ü" * 5000 + "q@r.st"]


def test_base_kinds_equal_their_patterns_on_odd_and_random_texts(documents):
    rng = np.random.default_rng(3)
    texts = TEXTS + ["".join(rng.choice(list("a1@.+- (4é"), 60)) for _ in range(400)]
    rows = find_personal_data(documents(enumerate(texts))).collect()
    for row in rows:
        assert [tuple(s) for s in row.spans if s.kind in PATTERNS] == by_patterns(texts[row.doc_id]), texts[row.doc_id]


def test_cues_lead_to_accounts_logins_and_secrets(documents):
    text = "IBAN: DE00 1234 5678 9012 3456 78, ftp://me:word@host.example, password=hunter22x, the account of 1066"
    row = redact_personal_data(documents([(1, text)])).first()
    assert {s.kind: text[s.start:s.end] for s in row.spans} == {
        "account": "DE00 1234 5678 9012 3456 78", "email": "word@host.example",
        "login": "ftp://me:word@", "secret": "hunter22x"}
    assert row.redacted == "IBAN: [account], [login], password=[secret], the account of 1066"


def test_clean_and_null_texts_stay(documents):
    rows = {r.doc_id: r.redacted for r in redact_personal_data(documents([(1, "No data, só."), (2, None), (3, "")])).collect()}
    assert rows == {1: "No data, só.", 2: None, 3: ""}


def test_secrets_keep_whole_letters(documents):
    # Made-up secrets; in UTF-8, their letters hold bytes that are white space in Latin-1.
    secrets = ["abcdefgà", "Ångström12", "x\u00a0y\u00a0z1", "àÅàÅàÅ", "ключ\u0085и7"]
    for secret in secrets:
        row = redact_personal_data(documents([(1, f"Å password: {secret} rest à")])).first()
        assert row.redacted == "Å password: [secret] rest à"


def test_whole_schemes_are_read(documents):
    text = "1+postgresql+psycopg2://me:word1@host/db " + "a" * 40 + "://b:c@d 9://e:f@g"
    row = redact_personal_data(documents([(1, text)])).first()
    assert [text[s.start:s.end] for s in row.spans if s.kind == "login"] == [
        "postgresql+psycopg2://me:word1@", "a" * 40 + "://b:c@"]
