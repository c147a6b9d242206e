"""Stop words by language. They are frequent in prose but rare in boilerplate such as menus and captions."""

_STOP_WORDS_BY_LANGUAGE = {
    "en": """a an and are as at be but by for from had has have he her his i if in is it its not of on or she so
        that the their there they this to was we were which will with you""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im in
        ist mit nach nicht sich sie sind und von war wie wir wird zu""",
    "fr": """à au aux avec ce dans de des du elle en est et il je la le les mais ne nous on ou par pas plus pour
        que qui se son sont sur un une vous""",
    "es": """a al como con de del el en es esta este ha la las le lo los más no o para pero por que se si sin su
        sus un una y""",
}

STOP_WORDS = frozenset(
    word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
