"""Synthetic records, messages and files covering the edge cases of every rule. Many are deliberately malformed."""

from tests.records import artist, csv_text, file, make_feed_message, track

LONG_ID = "x" * 23
MINUTES_PER_WEEK = 7 * 24 * 60

TRACKS = [
    track("plain", "a1"),
    track("plain", "a1"),
    track("plain  ", "a2", popularity="51"),
    track("plain", "a3", energy="none"),
    track("", "a1", "a2"),
    track(None, id_artists=None),
    track("y" * 22 + "  ", "a1"),
    track(LONG_ID, "only-rejected"),
    track("\N{GUITAR}" * 22, "\N{GUITAR}" * 22, name="\N{GUITAR}" * 2000),
    track("long-name", "a1", name="n" * 2001),
    track("unnamed", "only-dropped", name=""),
    track("null-name", "only-dropped", name=None),
    track("blank-name", "a1", name=" \t"),
    track("quoted", "a1", name=' "Live", it\'s\r\nlate\\'),
    track("short", "only-dropped", duration_ms="59999"),
    track("minute", "a2", "a2", duration_ms="60000"),
    track("exponent", "a1", duration_ms="2.1e5"),
    track("far-below", "a1", duration_ms="-" + "9" * 30),
    track("far-above", "a1", duration_ms="9" * 30),
    track("longest", "a1", duration_ms=str(2**63 - 1), popularity=str(2**31 - 1)),
    track("no-duration", "only-rejected", duration_ms=None),
    track(
        "too-popular",
        "a1",
        popularity=str(2**31),
        key="C#",
        tempo="1e8",
        loudness="-Infinity",
    ),
    track(
        "decorated",
        "a1",
        popularity="\N{NO-BREAK SPACE}+7 stars",
        tempo="120 bpm",
        energy=".5e0x",
        valence="0x1p3",
    ),
    track(
        "halves",
        "a1",
        energy="0.00000000005",
        loudness="-0.00000000015",
        tempo="99999999.9",
        liveness="1e-400",
    ),
    track("medium", "a1", danceability="0.6", release_date="2000-02-29"),
    track("medium-too", "a1", danceability=".5", release_date="1900-02-29"),
    track("infinite", "a1", danceability="Infinity", release_date=" 2001 -\t3-4-junk"),
    track("not-a-number", "a1", danceability="NaN", release_date="0"),
    track("far-future", "a1", "a4", release_date="32767-13-40"),
    track("too-far", "a1", release_date="32768"),
    track("no-date", "a1", release_date=""),
    track("open-date", "a1", release_date="2001--x"),
    track("no-credit"),
    track("only-overlong", LONG_ID),
    track("half-overlong", "a1", LONG_ID, "a4"),
    track(
        "padded",
        id_artists="[\t'a1'\N{IDEOGRAPHIC SPACE},, \"a2\"]",
        artists="['ACT A1', '', 'Two']",
    ),
    track("comma", "a1", artists="['Earth, Sea']"),
    track("dangling", "nobody", "NEAR", "rejected", "zero", "negative"),
    track("reissue-1", "a1", "a2", name="Same Song", release_date="1999-05"),
    track("reissue-2", "a2", "a1", "a1", name=" SAME SONG\t", release_date="1999"),
    track("reissue-3", "a1", name="Same Song"),
    track("namesakes", "n1", "n2", "n3", "n4", "n5", "n6", "n7"),
]

ARTISTS = [
    artist("a1", "pop", "dance pop", "pop"),
    artist("a2", followers="12.9", genres="[rock  pop]", popularity=None),
    artist(
        "a2",
        followers=str(2**31 - 1),
        genres="[ \"children's, music\" , ' ' ,'Pop']",
        name="[Act] a2'",
    ),
    artist("a3", genres="['open", name=None),
    artist("a4", "g" * 255, "", "g" * 256, "last"),
    artist("", "nameless", followers="7"),
    artist(None, followers="8", genres=None),
    artist(" a1"),
    artist("near "),
    artist("Near"),
    artist("rejected", followers=str(2**31), name="n" * 501),
    artist(LONG_ID),
    artist("zero", followers="many"),
    artist("negative", followers=str(-(2**31))),
    artist("only-dropped", "folk"),
    artist("only-rejected", "folk", "jazz"),
    artist("uncredited", "folk", "g" * 256),
    artist("uncredited"),
    artist("n1", name="Lull"),
    artist("n2", name=" LULL\N{EM SPACE}"),
    artist("n3", name="Lul"),
    artist("n4", name="\N{GUITAR}ull"),
    artist("n5", name="Llul"),
    artist("n6", name="Q"),
    artist("n7", name="\N{REPLACEMENT CHARACTER}ull"),
]

_TRACK_MESSAGES = [
    (10, track("plain ", "a4", LONG_ID, "", "a4", popularity="99")),
    (5, track("plain", "a1"), False, 600),
    (20, track("plain", "a1", energy="")),
    (30, track("minute", "a2", energy="0.9")),
    (30, track("minute"), True),
    (40, track("quoted", energy="broken"), True),
    (50, track("quoted", "a1", release_date="1800")),
    (
        60,
        track("medium", "a1", danceability="0.6", release_date="2000-02-29"),
        False,
        60,
    ),
    (61, track("medium-too", "a1", danceability=".5", release_date="1900"), False, -5),
    (70, track("not-a-number", "a1", name="")),
    (70, track("far-future", "a1", duration_ms="1")),
    (80, track("never-there"), True),
    (90, track(None, "uncredited", "only-dropped")),
    (100, track("s1", "burst")),
    (130, track("s1", "burst")),
    (160.001, track("s2", "burst")),
    (-30_000_000, track("before-the-epoch", "burst", "a1")),
    (
        MINUTES_PER_WEEK + 100,
        track("waits", "just-before", "too-early", "just-after", "too-late"),
    ),
]

_ARTIST_MESSAGES = [
    (10, artist("a1", "new", followers="200")),
    (10, artist("a1", "newer", "g" * 256, followers="300")),
    (15, artist("a1", followers="300.9")),
    (20, artist("a1", followers=str(2**31))),
    (50, artist("a1", followers=str(2**31)), True),
    (60, artist("a1", "back", followers="300")),
    (
        MINUTES_PER_WEEK,
        artist("a1", "again", followers=str(2**31 - 1)),
        False,
        -2 * MINUTES_PER_WEEK,
    ),
    (MINUTES_PER_WEEK - 1, artist("a1", followers=str(-(2**31)))),
    (10, artist("a2"), True),
    (11, artist("a4", followers="1")),
    (5, artist(None, followers="9")),
    (5, artist("nobody", "found")),
    (5, artist("stranger")),
    (100, artist("just-before", followers="1")),
    (100, artist("just-before", followers="2")),
    (99.999, artist("too-early")),
    (MINUTES_PER_WEEK, artist("just-after"), True),
    (2 * MINUTES_PER_WEEK + 100, artist("just-after")),
    (2 * MINUTES_PER_WEEK + 100.001, artist("too-late")),
]


def _feed(entries):
    messages = [
        make_feed_message(10**12 + index, *entry) for index, entry in enumerate(entries)
    ]
    return messages + messages[::3]


def _make_csv_files(records):
    fields = list(records[0])
    valid_csv = csv_text(records)
    header = ",".join(fields)
    return [
        file(text)
        for text in (
            valid_csv,
            valid_csv,
            csv_text(records[:5], ["extra", *reversed(fields)], "\r\n").removesuffix(
                "\r\n"
            ),
            header,
            header + "\n\n",
            header + ",id\n",
            header.replace(",", ";"),
            valid_csv + '"cut off',
            valid_csv + "too,short\n",
            csv_text(records[:1]).replace("Act", 'A"ct'),
            "",
            None,
        )
    ]


DATASETS = {
    "raw_tracks": TRACKS,
    "raw_artists": ARTISTS,
    "track_feed": _feed(_TRACK_MESSAGES),
    "artist_feed": _feed(_ARTIST_MESSAGES),
    "track_files": _make_csv_files(TRACKS),
    "artist_files": _make_csv_files(ARTISTS),
}
