import numpy as np

from rivulet.llm.chains import filtered, smoothed


def test_blocks_equal_the_plain_recursion_and_path_sums():
    rng = np.random.default_rng(5)
    step, start = rng.random((3, 3)), rng.random(3)
    lengths = [1, 4, 2, 5, 1]
    emit = rng.random((sum(lengths), 3)) + 0.01
    first = np.zeros(len(emit), bool)
    first[np.cumsum([0, *lengths[:-1]])] = True
    marginals, steps, factors = smoothed(step, start, emit, first)
    expected_steps, at = np.zeros((3, 3)), 0
    for n in lengths:
        total, tags = 0.0, np.zeros((n, 3))
        own_steps = np.zeros((3, 3))
        for path in np.ndindex(*[3] * n):
            weight = start[path[0]] * emit[at, path[0]]
            for i in range(1, n):
                weight *= step[path[i - 1], path[i]] * emit[at + i, path[i]]
            total += weight
            for i, tag in enumerate(path):
                tags[i, tag] += weight
                if i:
                    own_steps[path[i - 1], tag] += weight
        assert np.isclose(np.prod(factors[at : at + n]), total)
        assert np.allclose(marginals[at : at + n], tags / total)
        expected_steps += own_steps / total
        at += n
    assert np.allclose(steps, expected_steps)


def test_no_tokens():
    states, factors = filtered(np.eye(2), np.ones(2), np.zeros((0, 2)), np.zeros(0, bool))
    assert states.shape == (0, 2) and factors.shape == (0,)
