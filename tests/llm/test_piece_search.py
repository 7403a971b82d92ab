"""What the search for pieces shares between words, made up here."""

from __future__ import annotations

from commsettle.llm.piece_encoding import best_pieces, merged, piece_endings, pieces_of_sorted

SCORES = {p: -i for i, p in enumerate(["a", "b", "c", " ", "ab", " a", "bc", "abc", " ab", "ca", "cab"])}


def test_a_common_start_is_searched_once():
    asked = []

    def follows(a: str, b: str) -> bool:
        asked.append(b)
        return merged(a + b, SCORES) == ([a, b] if a else [b])

    words = sorted({" " + a + b + c + "abcab"[k:] for a in "abc" for b in "abc" for c in "abc" for k in range(5)} | {" " + "abc" * 9})
    endings = piece_endings(SCORES)
    alone = [list(best_pieces(w, SCORES, endings, 3, follows)) for w in words]
    apart = len(asked)
    assert list(pieces_of_sorted(words, SCORES, endings, follows)) == alone == [merged(w, SCORES) for w in words]
    assert len(asked) - apart < 0.7 * apart
