import random

import pytest

# Texts made up for the tests.
WORDS = ("alder birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew ash beech "
         "cherry ebony holly linden mahogany olive poplar teak walnut").split()
DOCS = "doc_id long, text string, score string, pieces string"


def prose(seed, length):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(length))


@pytest.fixture(scope="session")
def texts():
    """Copies, near copies, shared passages, nulls, blanks, short, long and repetitive texts."""
    base, passage = prose(1, 200), prose(2, 90)
    near = base.split()
    near[50] = "changed"
    out = [base, base.upper(), " ".join(near), " ".join(near[5:]), None, "", "  \n ", "two words", "Two\twords", "é😀漢",
           prose(3, 60) + " " + passage + " " + prose(4, 30), passage, prose(5, 5) + " " + passage, "ab " * 400,
           prose(6, 5000), "x" * 399, "x" * 900, "trailing  spaces  ", "a b c d e f g h i j"]
    return list(enumerate(out))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "old", "old") for i, t in texts], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
