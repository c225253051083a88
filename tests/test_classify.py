"""Classifier golden cases: whole words, rule order and the older keyword presets."""

from citewise.operators import classify
from tests.rows import export_row, exports

CASES = [
    ("175-10 G", "anything", "P", "ORD:PARKING_LIST"),
    (" 39:4-98", "PARKING", "M", "CODE:TITLE39"),  # 'PARKING' is not the whole word 'park'
    ("88-1", "FIRE LANES", "P", "FALLBACK:PARKING"),  # nor is 'FIRE LANES' the phrase 'fire lane'
    ("88-1", "FIRELANE blocked", "P", "DESC:PARKING"),  # inner spaces are optional
    ("88-1", "barking DOG", "C", "DESC:SPECIAL"),
    ("39: 4", "no parking zone", "P", "DESC:PARKING"),
    ("140-2", "Red  Light", "M", "DESC:MOVING"),
    (None, None, "P", "FALLBACK:PARKING"),
]


def test_rule_classifier(spark):
    df = exports(spark, [export_row(file_row=i, statute=s, violation_description=d) for i, (s, d, _, _) in enumerate(CASES)])
    got = [(r.type, r.classify_reason) for r in classify.classify_by_rules(df).orderBy("file_row").collect()]
    assert got == [(t, why) for _, _, t, why in CASES]


def test_keyword_presets(spark):
    rows = [("39:4-98", "PARKING"), ("88-1", "PARKING LOT"), ("88-1", "DOG"), ("88-1", "OTHER"), ("X39:1", "OTHER")]
    df = exports(spark, [export_row(file_row=i, statute=s, violation_description=d) for i, (s, d) in enumerate(rows)])
    for preset, want in {"b": ["M", "P", "C", "P", "P"], "c": ["M", "P", "P", "P", "M"], "d": ["M", "P", "C", "C", "M"]}.items():
        got = [r.type for r in classify.classify_by_keywords(df, preset).orderBy("file_row").collect()]
        assert got == want, preset
