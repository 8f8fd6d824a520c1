"""A small hand-written corpus whose expected examples are worked out by hand.

All names, ids and lines are made up for the tests.
"""

SPEAKERS = """\
u1@ANA@m1@harbour lights@f@1
u2@BEN@m1@harbour lights@m@2
u10@CLEO@m1@harbour lights@f@3
u3@DEV@m1@harbour lights@m@?
u4@EDEN@m1@harbour lights@?@?
u5@FAY@m1@harbour lights@F@6
u6@GUS@m2@night ferry@m@1
u7@HANA@m2@night ferry@f@2
u8@IRIS@m2@night ferry@f@3
u9@JON@m2@night ferry@m@4
"""

DIALOGUES = """\
u2@u1@m1@['L100', 'L101', 'L102', 'L103']
u1@u2@m1@['L95', 'L96', 'L97', 'L98', 'L99']
u2@u10@m1@['L200', 'L201']
u1@u3@m1@['L300', 'L301', 'L302']
u1@u10@m1@['L400']
u4@u2@m1@['L410']
u5@u2@m1@['L420']
u1@u99@m1@['L430']
u6@u7@m2@['L500', 'L501', 'L502']
u6@u8@m2@['L600', 'L601']
u7@u9@m2@['L700', 'L701', 'L702', 'L703', 'L704', 'L705', 'L706', 'L707', 'L708']
u9@u8@m2@['L800', 'L801']
"""

LINES = """\
L95@u1@m1@ANA@You came.
L96@u2@m1@BEN@Late, as usual.
L97@u1@m1@ANA@Write to ana@example.org
L98@u2@m1@BEN@
L99@u1@m1@ANA@Say "yes".
L100@u2@m1@BEN@Still here?
L101@u1@m1@ANA@Waiting.
L102@u2@m1@BEN@Ana, I LOVE YOU.
L103@u1@m1@ANA@I love you too.
L200@u2@m1@BEN@Cold out.
L201@u10@m1@CLEO@I love your coat.
L300@u1@m1@ANA@I love you.
L301@u3@m1@DEV@What?
L302@u1@m1@ANA@I said I love you.
L400@u1@m1@ANA@Tea?
L410@u4@m1@EDEN@Move along.
L420@u5@m1@FAY@Next.
L430@u1@m1@ANA@Who is there?
L500@u6@m2@GUS@I love
L501@u7@m2@HANA@you mean the sea?
L502@u6@m2@GUS@The sea.
L600@u6@m2@GUS@Tickets.
L700@u7@m2@HANA@One.
L701@u9@m2@JON@Two.
L702@u7@m2@HANA@Three.
L703@u9@m2@JON@Four.
L704@u7@m2@HANA@Five.
L705@u9@m2@JON@Six.
L706@u7@m2@HANA@Seven.
L707@u9@m2@JON@Eight.
L708@u7@m2@HANA@Nine.
L800@u9@m2@JON@Fog.
L801@u8@m2@IRIS@Again.
L999@u6@m2@GUS@Nobody hears I love you.
"""

EXPECTED_EXAMPLES = [
    ("pre_love", "m1-u1-u2", "(102) Ana  I LOVE YOU.", "L101 | L100 | L99 | L98 | L97 | L96",
     'Waiting. | Still here? | Say "yes". |  | Write to ana | Late  as usual.'),
    ("pre_love", "m1-u10-u2", "(201) I love your coat.", "L200", "Cold out."),
    ("neutral", "m2-u6-u7", "", "L501 | L500", "you mean the sea? | I love"),
    ("neutral", "m2-u6-u8", "", "L600", "Tickets."),
    ("neutral", "m2-u7-u9", "", "L706 | L705 | L704 | L703 | L702 | L701",
     "Seven. | Six. | Five. | Four. | Three. | Two."),
    ("neutral", "m2-u8-u9", "", "L800", "Fog."),
]

# Negatives the keyed draw keeps when two positives face four negatives.
KEPT_NEGATIVES = {"m2-u6-u8", "m2-u7-u9"}


def java_split(value: str, sep: str) -> list[str]:
    """Split like Java's String.split with a literal separator: trailing empties dropped."""
    parts = value.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def frames(spark, sep: str = "@"):
    """The golden corpus as utterances, dialogues and speakers DataFrames."""
    def rows(text, n):
        out = []
        for line in text.splitlines():
            p = java_split(line, sep)
            p = (p + [""] * n)[:n]
            out.append(tuple(p))
        return out

    utter = spark.createDataFrame(rows(LINES, 5), "line_id string, speaker_id string, movie_id string, speaker_name string, text string")
    dial = spark.createDataFrame(rows(DIALOGUES, 4), "speaker1_id string, speaker2_id string, movie_id string, line_ids_raw string")
    spk = spark.createDataFrame(rows(SPEAKERS, 6), "speaker_id string, speaker_name string, movie_id string, title string, gender string, credit_pos string")
    return utter, dial, spk
