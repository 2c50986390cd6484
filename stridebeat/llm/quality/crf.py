"""A linear-chain conditional random field with the labels boilerplate (0) and content (1)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LineCrf:
    """CRF that scores `features @ weights` per content line, plus `transitions[from, to]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode each text and return a mask of content lines. Ties resolve to content."""
        scores = (features @ self.weights).tolist()
        labels = []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            labels += self._viterbi(scores[start:end])
        return np.array(labels, bool)

    def _viterbi(self, scores: list[float]) -> list[bool]:
        if not scores:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        boilerplate_score = 0.0
        content_score = scores[0]
        backpointers = []
        for score in scores[1:]:
            to_boilerplate = boilerplate_score + trans_00, content_score + trans_10
            to_content = boilerplate_score + trans_01, content_score + trans_11
            backpointers.append(
                (to_boilerplate[1] >= to_boilerplate[0], to_content[1] >= to_content[0])
            )
            boilerplate_score = max(to_boilerplate)
            content_score = max(to_content) + score
        labels = [content_score >= boilerplate_score]
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]

    def refit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        steps: int = 100,
        l2_penalty: float = 0.05,
    ) -> "LineCrf":
        """Fit a MAP estimate to equal-length labelled sequences, with this model as Gaussian prior.

        `features` has shape (sequences, lines, features). Uses AdaGrad on the exact gradient.
        """
        prior = np.concatenate([self.weights, self.transitions.ravel()])
        params = prior
        squared_grad_sum = 1e-8
        model = self
        for _ in range(steps):
            gradient = model.gradient(features, labels) - l2_penalty * (params - prior)
            squared_grad_sum = squared_grad_sum + gradient**2
            params = params + gradient / np.sqrt(squared_grad_sum)
            model = LineCrf(params[:-4], params[-4:].reshape(2, 2))
        return model

    def gradient(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient with respect to the weights and transitions.

        The gradient is the observed counts minus the expected counts.
        """
        scores = (features @ self.weights).T
        emissions = np.stack(
            [np.exp(-np.maximum(scores, 0)), np.exp(np.minimum(scores, 0))], -1
        )
        exp_transitions = np.exp(self.transitions)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for line in range(1, len(scores)):
            forward[line] = _normalise(
                (forward[line - 1] @ exp_transitions) * emissions[line]
            )
            backward[-line - 1] = _normalise(
                (backward[-line] * emissions[-line]) @ exp_transitions.T
            )
        content_probs = _normalise(forward * backward)[..., 1].T
        next_messages = (emissions * backward)[1:]
        next_messages /= ((forward[:-1] @ exp_transitions) * next_messages).sum(
            -1, keepdims=True
        )
        expected_counts = exp_transitions * (
            forward[:-1].reshape(-1, 2).T @ next_messages.reshape(-1, 2)
        )
        observed_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        weight_gradient = np.tensordot(labels - content_probs, features, 2)
        return np.concatenate(
            [weight_gradient, observed_counts - expected_counts.ravel()]
        )


def _normalise(probs: np.ndarray) -> np.ndarray:
    return probs / (probs[..., :1] + probs[..., 1:])
