"""The entropy scan against a plain one that counts every window anew; names and paths must stay."""

import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from deskpulse.llm import secrets

NAMES = """getUserById2AndReturnAllRows wp/content/uploads/2019/07/IMG convertUtf8StringToBase64Array images/2020/11/DSC01234/large
TestCase12VerifyLoginWithInvalidPassword com/google/android/gms/v23/internal AbstractSingletonProxyFactoryBean2 en/US/docs/Web/API/v2/Element
2019/07/15/how/to/cook/rice Http2ServerConnectionHandlerBuilder parseInt32FromLittleEndianBytes My_Document_2020_Final_Version_Reviewed
How-To-Install-Python-3-On-Windows-10 Screenshot_2021-03-04_at_10-22-33_PM Donaudampfschifffahrtsgesellschaft1 usr/share/doc/libssl1/examples""".split()


def spans(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r[0] for r in secrets.find_secrets(docs).orderBy("doc_id").select(secrets.spell_spans(F.col("spans"))).collect()]


def random_windows(key, least_bits):
    """First and last place of the windows that are random enough."""
    at = []
    for i in range(len(key) - secrets.WINDOW + 1):
        counts = Counter(key[i : i + secrets.WINDOW]).values()
        if -sum(c / secrets.WINDOW * math.log2(c / secrets.WINDOW) for c in counts) >= least_bits - 1e-9:
            at.append(i)
    return (at[0], at[-1] + secrets.WINDOW) if at else None


def test_windows_match_plain_counts(spark):
    draw = random.Random(9)  # made-up keys, some with a dull middle or end
    keys = []
    for _ in range(300):
        few = draw.sample(string.ascii_letters + string.digits, draw.randint(8, 14))
        parts = [draw.choices(string.ascii_letters + string.digits, k=draw.randint(0, 30)), draw.choices(few, k=draw.randint(10, 40))]
        keys.append("".join(sum(draw.sample(parts, 2), [])))
    want = []
    for key in keys:
        stretches = re.findall(secrets.STRETCH, key)
        fits = len(key) >= secrets.WINDOW and re.search("[0-9]", key) and re.search("[A-Za-z]", key) and not re.search(secrets.ALLOWED, key)
        found = random_windows(key, 3.7) if fits and len(key) < secrets.NAME_STRETCH * len(stretches) else None
        want.append(f"entropy:{found[0] + 2}:{found[1] + 2}" if found else "")
    assert 100 < sum(map(bool, want)) < 300
    assert spans(spark, [f"é {key} x" for key in keys]) == want


def test_names_and_paths_are_no_secrets(spark):
    assert spans(spark, [f"see {name} there" for name in NAMES]) == [""] * len(NAMES)


def test_a_key_in_a_path_and_a_very_long_string(spark):
    draw = random.Random(3)  # made-up keys
    key = lambda n: "".join(draw.choices(string.ascii_letters + string.digits + "+/", k=n))
    texts = [f"downloads/archive/shared/documents/company/reports/{key(30).replace('/', '+')}", f"image {key(200_000)} end"]
    got = spans(spark, texts)
    assert got[0].startswith("entropy:") and got[0].endswith(f":{len(texts[0])}")
    assert got[1] == "entropy:6:200006"
