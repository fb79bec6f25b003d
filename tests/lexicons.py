"""Small lexicons written for the tests (not a real slang or stop list)."""

SLANG_LINES = ["jl,jalan", "yg,yang", "gak,tidak", "bgt,banget", "ramlan,ramai lancar",
               "per3an,pertigaan", "aa,bb", "bb,cc"]
STOP_WORDS = "yang tidak di dan lancar the and of de la le der die".split()


def lexicon_frames(spark):
    slang = spark.createDataFrame([(i + 1, line) for i, line in enumerate(SLANG_LINES)],
                                  "line_no int, line string")
    stop = spark.createDataFrame([(w,) for w in STOP_WORDS], "word string")
    return slang, stop
