"""Model fitting that MLlib does not cover, as distributed full-batch optimizers.

Each iteration is one Spark job: every partition evaluates the loss, gradient
(and, for Newton steps, Hessian) of its rows with NumPy inside
``mapInPandas``, the per-partition sums are added up by grouped aggregations,
and only the summed vector (a fixed size, independent
of the number of rows) reaches the driver, which takes the step. This is the
same shape as MLlib's own optimizers.

- ``fit_squared_hinge``: linear SVM with the squared hinge loss
  ``0.5 ||w||^2 + C sum_i max(0, 1 - y_i m_i)^2`` (intercept unpenalized), by
  Newton's method with a generalized Hessian and a backtracking line search.
- ``random_fourier_features``: the random-feature map of Rahimi and Recht, so
  an RBF-kernel SVM becomes a linear SVM on ``D`` cosine features.
- ``train_network``: a one-hidden-layer ReLU network with a sigmoid output,
  trained with Adam on full batches, optionally against an adversary that
  predicts the protected group from the output (Zhang, Lemoine and Mitchell,
  2018). The classifier step removes the projection of its gradient on the
  adversary's gradient and subtracts ``alpha`` times the adversary's gradient;
  both gradients are summed over all partitions before the projection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.session import shuffles_removed

#: Vectors of all tasks reach the driver as they are while they hold no more numbers than this.
MOST_RECEIVED = 1 << 14
#: Rows of a batch that are turned into matrices at once.
BATCH_ROWS = 2048


# ---------------------------------------------------------------- distributed sums

def training_rows(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` persisted for repeated full passes, over at least ``min_partitions``
    partitions (the session's default parallelism when not given).

    Small inputs often arrive as one partition (one file, or a shuffle that
    adaptive execution coalesced), which would run every pass as a single task;
    those are spread round-robin first. Inputs already that wide are only
    persisted. The caller unpersists the result after the fit."""
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        df = df.repartition(want)
    return df.persist()


def partition_sums(df: DataFrame, columns: Sequence[str], size: int,
                   fn: Callable[[pd.DataFrame], np.ndarray], fan_in: int = 64) -> np.ndarray:
    """Sum of ``fn(batch)`` (a vector of ``size``) over all rows of ``df``.

    A tree reduction: each task adds up its batches into one vector, and grouped
    sums add up ``fan_in`` vectors at a time until one is left, or few that are
    short. What reaches the driver is one vector or ``MOST_RECEIVED`` numbers,
    whatever the number of rows or partitions. ``fn`` gets at most ``BATCH_ROWS``
    rows at once, so that what it makes of them stays small."""
    cols = list(columns)

    def per_partition(batches):
        acc = np.zeros(size)
        seen = False
        for pdf in batches:
            for first in range(0, len(pdf), BATCH_ROWS):
                acc += fn(pdf.iloc[first:first + BATCH_ROWS])
                seen = True
        if seen:
            yield pd.DataFrame({"v": [acc]})

    def add_up(pdf):
        return pd.DataFrame({"g": [pdf["g"].iloc[0]], "v": [np.sum(np.stack(pdf["v"].to_numpy()), axis=0)]})

    # More tasks than cores would only make more vectors.
    count = min(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism)
    parts = df.select(*cols).coalesce(max(1, count)).mapInPandas(per_partition, "v array<double>")
    if count > fan_in or count * size > MOST_RECEIVED:
        parts = parts.withColumn("g", F.spark_partition_id())
        while count > 1:
            count = -(-count // fan_in)
            grouped = parts.withColumn("g", F.floor(F.col("g") / fan_in).cast("int")).groupBy("g")
            parts = grouped.applyInPandas(add_up, "g int, v array<double>")
        parts = parts.select("v")
    # Arrow transfer: the vectors arrive as one flat buffer, not as pickled
    # rows (about half the time per pass for long vectors).
    with shuffles_removed(df.sparkSession):
        partial = parts.toArrow().column("v").combine_chunks()
    if len(partial) == 0:
        return np.zeros(size)
    return np.asarray(partial.flatten(), dtype=float).reshape(len(partial), size).sum(axis=0)


def feature_matrix(pdf: pd.DataFrame, features: Sequence[str]) -> np.ndarray:
    return pdf[list(features)].to_numpy(dtype=float)


# ---------------------------------------------------------------- squared-hinge linear SVM

@dataclass
class LinearModel:
    """Coefficients per feature and an intercept; the margin is ``x . w + b``."""

    features: list[str]
    weights: np.ndarray
    intercept: float
    iterations: int = 0
    objective: float = float("nan")

    def margin(self):
        z = F.lit(float(self.intercept))
        for name, w in zip(self.features, self.weights):
            z = z + F.col(name).cast("double") * F.lit(float(w))
        return z

    def coefficients(self) -> list[tuple[str, float]]:
        return [(n, float(w)) for n, w in zip(self.features, self.weights)] + [("intercept", float(self.intercept))]


def _column_scale(df: DataFrame, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    row = df.agg(*aggs).collect()[0]
    mean = np.array([row[f"m_{f}"] or 0.0 for f in features])
    sd = np.array([row[f"s_{f}"] or 0.0 for f in features])
    sd[sd == 0] = 1.0
    return mean, sd


def fit_squared_hinge(df: DataFrame, features: Sequence[str], label: str, c: float = 1.0,
                      max_iter: int = 50, tol: float = 1e-10) -> LinearModel:
    """Minimize ``0.5 ||w||^2 + c * sum max(0, 1 - y m)^2`` with y = 2 label - 1.

    Features are centred and scaled inside the solver for conditioning; the
    penalty stays on the original coefficients, so the minimizer is that of the
    stated objective."""
    features = list(features)
    p = len(features)
    cols = [*features, label]
    df = training_rows(df.select(*cols))
    mean, sd = _column_scale(df, features)
    penalty = np.append(1.0 / sd ** 2, 0.0)

    def stats(beta: np.ndarray, with_hessian: bool):
        size = 1 + (p + 1) + ((p + 1) ** 2 if with_hessian else 0)

        def fn(pdf):
            x = np.hstack([(feature_matrix(pdf, features) - mean) / sd, np.ones((len(pdf), 1))])
            y = 2.0 * pdf[label].to_numpy(dtype=float) - 1.0
            slack = 1.0 - y * (x @ beta)
            act = slack > 0
            out = [np.array([np.sum(slack[act] ** 2)]), -2.0 * (x[act].T @ (slack[act] * y[act]))]
            if with_hessian:
                out.append(2.0 * (x[act].T @ x[act]).ravel())
            return np.concatenate(out)

        return partition_sums(df, cols, size, fn)

    def objective(beta, loss):
        return 0.5 * np.sum(penalty * beta ** 2) + c * loss

    beta = np.zeros(p + 1)
    s = stats(beta, True)
    f_old = objective(beta, s[0])
    it = 0
    for it in range(1, max_iter + 1):
        grad = penalty * beta + c * s[1:p + 2]
        hess = np.diag(penalty + 1e-12) + c * s[p + 2:].reshape(p + 1, p + 1)
        step = np.linalg.solve(hess, -grad)
        t, accepted = 1.0, False
        while t > 1e-8:
            cand = beta + t * step
            s_new = stats(cand, True)
            f_new = objective(cand, s_new[0])
            if f_new <= f_old + 1e-4 * t * grad @ step:
                accepted = True
                break
            t *= 0.5
        if not accepted:
            break
        improvement = (f_old - f_new) / max(abs(f_old), 1e-300)
        beta, s, f_old = cand, s_new, f_new
        if improvement < tol:
            break
    df.unpersist()
    w = beta[:p] / sd
    b = beta[p] - float(np.sum(beta[:p] * mean / sd))
    return LinearModel(features, w, b, it, f_old)


# ---------------------------------------------------------------- one-hidden-layer network

@dataclass
class Network:
    """ReLU hidden layer and a sigmoid output: logit = relu(x W1 + b1) . w2 + b2."""

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    history: list[dict] = field(default_factory=list)

    @staticmethod
    def init(n_inputs: int, hidden: int, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        return Network(rng.normal(0, np.sqrt(2.0 / n_inputs), (n_inputs, hidden)), np.zeros(hidden),
                       rng.normal(0, np.sqrt(1.0 / hidden), hidden), 0.0)

    def flat(self) -> np.ndarray:
        return np.concatenate([self.w1.ravel(), self.b1, self.w2, [self.b2]])

    def set_flat(self, v: np.ndarray) -> None:
        n, h = self.w1.shape
        self.w1 = v[:n * h].reshape(n, h)
        self.b1 = v[n * h:n * h + h]
        self.w2 = v[n * h + h:n * h + 2 * h]
        self.b2 = float(v[-1])

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.w1 + self.b1, 0.0) @ self.w2 + self.b2


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -60, 60)))


def _network_grads(net: Network, adv: np.ndarray, x: np.ndarray, y: np.ndarray, a: np.ndarray,
                   w: np.ndarray, with_adversary: bool) -> np.ndarray:
    """Summed [loss_p, grad_p (net), loss_a, grad_a (net), grad_a (adversary)]
    over one batch; ``adv`` = [u1, u2, u3, bias, c]."""
    h_pre = x @ net.w1 + net.b1
    h = np.maximum(h_pre, 0.0)
    z = h @ net.w2 + net.b2
    p = _sigmoid(z)
    loss_p = -np.sum(w * (y * np.log(p + 1e-12) + (1 - y) * np.log(1 - p + 1e-12)))

    def back(dz):
        """Gradient of sum(dz * z) with respect to the network parameters."""
        g_w2 = h.T @ dz
        g_b2 = np.sum(dz)
        dh = np.outer(dz, net.w2) * (h_pre > 0)
        return np.concatenate([(x.T @ dh).ravel(), dh.sum(axis=0), g_w2, [g_b2]])

    g_p = back(w * (p - y))
    if not with_adversary:
        return np.concatenate([[loss_p], g_p])
    u, ub, cc = adv[:3], adv[3], adv[4]
    k = 1.0 + abs(cc)
    s = _sigmoid(k * z)
    feats = np.stack([s, s * y, s * (1 - y)], axis=1)
    q = _sigmoid(feats @ u + ub)
    loss_a = -np.sum(w * (a * np.log(q + 1e-12) + (1 - a) * np.log(1 - q + 1e-12)))
    dq = w * (q - a)
    g_u = feats.T @ dq
    g_ub = np.sum(dq)
    ds = dq * (u[0] + u[1] * y + u[2] * (1 - y))
    dkz = ds * s * (1 - s)
    g_c = np.sum(dkz * z) * np.sign(cc) if cc != 0 else np.sum(dkz * z)
    g_a_net = back(dkz * k)
    return np.concatenate([[loss_p], g_p, [loss_a], g_a_net, g_u, [g_ub, g_c]])


class Adam:
    def __init__(self, size: int, lr: float):
        self.m = np.zeros(size)
        self.v = np.zeros(size)
        self.t = 0
        self.lr = lr

    def step(self, grad: np.ndarray) -> np.ndarray:
        self.t += 1
        self.m = 0.9 * self.m + 0.1 * grad
        self.v = 0.999 * self.v + 0.001 * grad ** 2
        m_hat = self.m / (1 - 0.9 ** self.t)
        v_hat = self.v / (1 - 0.999 ** self.t)
        return -self.lr * m_hat / (np.sqrt(v_hat) + 1e-8)


def train_network(df: DataFrame, x_col: str, y_col: str, a_col: str | None, weight_col: str, n_inputs: int,
                  hidden: int = 200, steps: int = 200, lr: float = 0.005, alpha: float = 0.1,
                  seed: int = 42, adversary_lr: float = 0.05) -> tuple[Network, np.ndarray | None]:
    """Full-batch Adam on the weighted rows of ``df`` (an array feature column,
    0/1 label, 0/1 group when an adversary is used). Returns the network and
    the adversary's parameters."""
    return train_networks(df, x_col, y_col, a_col, weight_col, n_inputs, [a_col is not None], hidden=hidden,
                          steps=steps, lr=lr, alpha=alpha, seed=seed, adversary_lr=adversary_lr)[0]


def train_networks(df: DataFrame, x_col: str, y_col: str, a_col: str | None, weight_col: str, n_inputs: int,
                   adversaries: Sequence[bool], hidden: int = 200, steps: int = 200, lr: float = 0.005,
                   alpha: float = 0.1, seed: int = 42,
                   adversary_lr: float = 0.05) -> list[tuple[Network, np.ndarray | None]]:
    """Several networks trained side by side on the same rows, one per entry of
    ``adversaries`` (True: against the group adversary, which needs ``a_col``).

    Each step is one Spark job returning every network's gradients, so k
    networks cost the passes of one; each network's arithmetic is exactly that
    of training it alone."""
    nets = [Network.init(n_inputs, hidden, seed) for _ in adversaries]
    n_params = nets[0].flat().size
    advs = [np.array([0.0, 0.0, 0.0, 0.0, 1.0]) for _ in adversaries]
    sizes = [1 + n_params + ((1 + n_params + 5) if with_adv else 0) for with_adv in adversaries]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(int)
    cols = [x_col, y_col, weight_col] + ([a_col] if any(adversaries) else [])
    df = training_rows(df.select(*cols))
    total_w = df.agg(F.sum(weight_col)).collect()[0][0] or 1.0
    opts = [(Adam(n_params, lr), Adam(5, adversary_lr)) for _ in adversaries]
    for step in range(1, steps + 1):
        snapshots = [(Network(n.w1, n.b1, n.w2, n.b2), a.copy()) for n, a in zip(nets, advs)]

        def fn(pdf, snapshots=snapshots):
            x = np.stack(pdf[x_col].to_numpy())
            y = pdf[y_col].to_numpy(dtype=float)
            w = pdf[weight_col].to_numpy(dtype=float)
            a = pdf[a_col].to_numpy(dtype=float) if any(adversaries) else np.zeros(len(pdf))
            return np.concatenate([_network_grads(net, adv, x, y, a, w, with_adv)
                                   for (net, adv), with_adv in zip(snapshots, adversaries)])

        everything = partition_sums(df, cols, int(offsets[-1]), fn) / total_w
        for j, with_adv in enumerate(adversaries):
            s = everything[offsets[j]:offsets[j + 1]]
            net, (opt_p, opt_a) = nets[j], opts[j]
            loss_p, g_p = s[0], s[1:1 + n_params]
            record = {"step": step, "loss": float(loss_p)}
            if with_adv:
                off = 1 + n_params
                loss_a, g_a = s[off], s[off + 1:off + 1 + n_params]
                g_adv = s[off + 1 + n_params:]
                unit = g_a / (np.linalg.norm(g_a) + 1e-12)
                g_p = g_p - (g_p @ unit) * unit - alpha * g_a
                advs[j] = advs[j] + opt_a.step(g_adv)
                record["adversary_loss"] = float(loss_a)
            net.set_flat(net.flat() + opt_p.step(g_p))
            net.history.append(record)
    df.unpersist()
    return [(net, (adv if with_adv else None)) for net, adv, with_adv in zip(nets, advs, adversaries)]


def descend_networks(df: DataFrame, start: Network, adversaries: Sequence[bool], steps: int, rate: float,
                     alpha: float = 0.1) -> list[Network]:
    """Plain gradient descent from given start weights, one network per entry of
    ``adversaries``, on the columns ``x`` (features), ``y`` (label) and ``a`` (group).

    Every step is one job over all rows, and network and adversary move at once. With
    g the gradient of the network's mean log loss and h that of the adversary's by the
    same parameters, the network follows g without its part along h, less ``alpha`` h."""
    size = start.flat().size
    nets = [Network(start.w1, start.b1, start.w2, start.b2) for _ in adversaries]
    advs = [np.array([0.0, 0.0, 0.0, 0.0, 1.0]) for _ in adversaries]
    ends = np.cumsum([1 + size + (size + 6 if with_adv else 0) for with_adv in adversaries])
    df = training_rows(df.select("x", "y", "a"))
    n = max(df.count(), 1)
    for _ in range(steps):
        def fn(pdf):
            x = np.stack(pdf["x"].to_numpy())
            y, a = pdf["y"].to_numpy(dtype=float), pdf["a"].to_numpy(dtype=float)
            return np.concatenate([_network_grads(net, adv, x, y, a, np.ones(len(x)), with_adv)
                                   for net, adv, with_adv in zip(nets, advs, adversaries)])

        sums = partition_sums(df, ["x", "y", "a"], int(ends[-1]), fn) / n
        for j, found in enumerate(np.split(sums, ends[:-1])):
            step = found[1:1 + size]
            if adversaries[j]:
                h = found[2 + size:2 + 2 * size]
                if np.any(h):
                    step = step - (step @ h) / (h @ h) * h - alpha * h
                advs[j] = advs[j] - rate * found[2 + 2 * size:]
            moved = Network(start.w1, start.b1, start.w2, start.b2)
            moved.set_flat(nets[j].flat() - rate * step)
            nets[j] = moved
    df.unpersist()
    return nets


def network_probability(net: Network, x_col: str):
    """A pandas UDF column: the network's probability for each feature array."""
    from pyspark.sql.functions import pandas_udf

    w1, b1, w2, b2 = net.w1, net.b1, net.w2, net.b2
    width = w1.shape[0]

    @pandas_udf("double")
    def prob(xs: pd.Series) -> pd.Series:
        x = np.stack([np.asarray(v, dtype=float)[:width] for v in xs]) if len(xs) else np.zeros((0, width))
        return pd.Series(_sigmoid(np.maximum(x @ w1 + b1, 0.0) @ w2 + b2))

    return prob(F.col(x_col))


# ---------------------------------------------------------------- many linear fits in one pass

LOSSES = ("squared_hinge", "logistic")


def _loss_grad_hess(kind: str, x: np.ndarray, y01: np.ndarray, n: np.ndarray, beta: np.ndarray):
    """Summed loss, gradient and Hessian of one linear model over rows ``x``, each counted ``n`` times."""
    z = x @ beta
    if kind == "logistic":
        p = 1.0 / (1.0 + np.exp(-np.clip(z, -60, 60)))
        root = x * np.sqrt(n * p * (1 - p))[:, None]
        return n @ (np.logaddexp(0.0, z) - y01 * z), x.T @ (n * (p - y01)), root.T @ root
    y = 2.0 * y01 - 1.0
    slack = 1.0 - y * z
    act = slack > 0
    x, y, n, slack = x[act], y[act], n[act], slack[act]
    root = x * np.sqrt(n)[:, None]
    return n @ slack ** 2, -2.0 * (x.T @ (n * slack * y)), 2.0 * (root.T @ root)


Expand = Callable[[np.ndarray], np.ndarray]


def _design(pdf: pd.DataFrame, x_col: str, expand: Expand | None) -> np.ndarray:
    """The rows' features, made from the stored ones by ``expand``, and a last column of ones."""
    x = np.stack(pdf[x_col].to_numpy())
    return np.hstack([expand(x) if expand else x, np.ones((len(pdf), 1))])


# Newton passes of the grid stop once no candidate moves by more than this,
# relative to its coefficients.
STEP_TOLERANCE = 1e-10


def fit_linear_grid(df: DataFrame, x_col: str, label: str, fold_col: str, folds: int, cs: Sequence[float],
                    kind: str, width: int, iters: int = 30, count_col: str | None = None,
                    expand: Expand | None = None) -> dict[tuple[int, float], np.ndarray]:
    """Fit ``0.5 ||w||^2 + C * sum loss`` for every (held-out fold, C) at once,
    fold ``-1`` meaning all rows, by trust-region Newton steps.

    Each pass evaluates loss, gradient and Hessian of all candidates on their
    training rows in one Spark job, so the whole grid costs at most ``iters``
    jobs rather than that many per candidate; a candidate is left out of further
    passes once its step is below ``STEP_TOLERANCE``. A row counts ``count_col``
    times. ``expand`` makes the ``width`` features from the stored ones in each
    pass, so that wide features are never kept. Returns coefficients (intercept
    last)."""
    keys = [(f, c) for f in [*range(folds), -1] for c in cs]
    d = width + 1
    per = 1 + d + d * d
    beta = {k: np.zeros(d) for k in keys}
    radius = {k: 10.0 for k in keys}
    prev = {}
    columns = [x_col, label, fold_col] + ([count_col] if count_col else [])

    def evaluate(current):
        def fn(pdf):
            x = _design(pdf, x_col, expand)
            y = pdf[label].to_numpy(dtype=float)
            n = pdf[count_col].to_numpy(dtype=float) if count_col else np.ones(len(pdf))
            fold = pdf[fold_col].to_numpy()
            out = []
            rows = {}
            for f, c in current:
                if f not in rows:
                    mask = fold != f if f >= 0 else np.ones(len(pdf), dtype=bool)
                    rows = {f: (x[mask], y[mask], n[mask])}
                loss, g, h = _loss_grad_hess(kind, *rows[f], current[(f, c)])
                out += [[loss], g, h.ravel()]
            return np.concatenate(out)

        s = partition_sums(df, columns, len(current) * per, fn)
        return {k: s[j * per:(j + 1) * per] for j, k in enumerate(current)}

    pen = np.append(np.ones(width), 0.0)
    moving = keys
    for _ in range(iters):
        stats = evaluate({k: beta[k] for k in moving})
        still = []
        for k in moving:
            c, st = k[1], stats[k]
            obj = 0.5 * np.sum(pen * beta[k] ** 2) + c * st[0]
            if k in prev and obj > prev[k][0]:
                radius[k] /= 4.0
                obj, st, b0 = prev[k]
            else:
                radius[k] = min(radius[k] * 2.0, 1e6)
                b0 = beta[k]
                prev[k] = (obj, st, b0)
            g = pen * b0 + c * st[1:1 + d]
            h = np.diag(pen + 1e-9) + c * st[1 + d:].reshape(d, d)
            step = np.linalg.solve(h, -g)
            norm = np.linalg.norm(step)
            if norm > radius[k]:
                step *= radius[k] / norm
            beta[k] = b0 + step
            if np.linalg.norm(step) >= STEP_TOLERANCE * (1.0 + np.linalg.norm(b0)):
                still.append(k)
        moving = still
        if not moving:
            break
    stats = evaluate(beta)
    out = {}
    for k in keys:
        obj = 0.5 * np.sum(pen * beta[k] ** 2) + k[1] * stats[k][0]
        out[k] = beta[k] if k not in prev or obj <= prev[k][0] else prev[k][2]
    return out


def fit_array_newton(df: DataFrame, x_col: str, label: str, c: float, kind: str, width: int,
                     max_iter: int = 100, expand: Expand | None = None) -> np.ndarray:
    """Minimize ``0.5 ||w||^2 + c * sum loss`` (``kind`` 'logistic' or
    'squared_hinge', intercept unpenalized) over an array feature column of
    ``width`` values, with the trust-region Newton passes of ``fit_linear_grid``.
    Returns the coefficients, intercept last."""
    rows = training_rows(df.select(F.col(x_col).alias("_x"), F.col(label).cast("double").alias("_y"),
                                   F.lit(0).alias("_fold")))
    beta = fit_linear_grid(rows, "_x", "_y", "_fold", 0, [c], kind, width, max_iter, expand=expand)[(-1, c)]
    rows.unpersist()
    return beta


def linear_margin(x_col: str, beta: np.ndarray) -> Column:
    """``x . w + b`` for an array column, with ``beta = [w..., b]``."""
    w = F.array(*[F.lit(float(v)) for v in beta[:-1]])
    products = F.zip_with(F.col(x_col), w, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v) + F.lit(float(beta[-1]))


def fit_logistic_newton(df: DataFrame, features: Sequence[str], label: str, c: float = 1.0,
                        max_iter: int = 100) -> LinearModel:
    """Minimize ``0.5 ||w||^2 + c * sum logloss`` (intercept unpenalized) by
    Newton passes: a few passes where quasi-Newton solvers need hundreds on
    wide, weakly regularized inputs."""
    features = list(features)
    arrays = df.select(F.array(*[F.col(f).cast("double") for f in features]).alias("_xs"), label)
    beta = fit_array_newton(arrays, "_xs", label, c, "logistic", len(features), max_iter)
    return LinearModel(features, beta[:-1], float(beta[-1]))


def held_out_accuracy(df: DataFrame, x_col: str, label: str, fold_col: str, models: dict,
                      count_col: str, expand: Expand | None = None) -> dict[tuple[int, float], float]:
    """Accuracy of each (fold, C) model on the rows of its held-out fold."""
    keys = [k for k in models if k[0] >= 0]
    size = 2 * len(keys)

    def fn(pdf):
        x = _design(pdf, x_col, expand)
        y, n = pdf[label].to_numpy(dtype=float), pdf[count_col].to_numpy(dtype=float)
        fold = pdf[fold_col].to_numpy()
        out = np.zeros(size)
        for j, k in enumerate(keys):
            mask = fold == k[0]
            pred = (x[mask] @ models[k] > 0).astype(float)
            out[2 * j] = n[mask] @ (pred == y[mask])
            out[2 * j + 1] = np.sum(n[mask])
        return out

    s = partition_sums(df, [x_col, label, fold_col, count_col], size, fn)
    return {k: (s[2 * j] / s[2 * j + 1] if s[2 * j + 1] else float("nan")) for j, k in enumerate(keys)}
