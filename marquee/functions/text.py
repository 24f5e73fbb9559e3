"""Constants of the ru_en analyzer: the word pattern and the stop-word lists."""

from __future__ import annotations

# A token is a maximal run of Unicode letters or digits; one apostrophe (' or ’)
# or period between two such characters joins them, everything else separates.
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:['’.][\p{L}\p{N}]+)*"

# The 33 English stop words of the analyzer's english_stop filter.
ENGLISH_STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into", "is", "it",
    "no", "not", "of", "on", "or", "such", "that", "the", "their", "then", "there", "these",
    "they", "this", "to", "was", "will", "with",
)

# The published Snowball Russian stop-word list (151 words), in its own order.
RUSSIAN_STOP_WORDS = tuple("""
и в во не что он на я с со как а то все она так его но да ты к у же вы за бы по только ее мне
было вот от меня еще нет о из ему теперь когда даже ну вдруг ли если уже или ни быть был него
до вас нибудь опять уж вам ведь там потом себя ничего ей может они тут где есть надо ней для мы
тебя их чем была сам чтоб без будто чего раз тоже себе под будет ж тогда кто этот того потому
этого какой совсем ним здесь этом один почти мой тем чтобы нее сейчас были куда зачем всех
никогда можно при наконец два об другой хоть после над больше тот через эти нас про всего них
какая много разве три эту моя впрочем хорошо свою этой перед иногда лучше чуть том нельзя такой
им более всегда конечно всю между
""".split())

# Possessive endings removed by the possessive filter.
POSSESSIVE_PATTERN = r"['’]s$"
