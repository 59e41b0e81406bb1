"""Identify the subtrees that hold a page's main content, using site-level statistics."""

from alertctl.llm.markup import Role

# Decay factor, per additional style, for the share of a node's importance that comes from its text and descendants.
_ATTENUATION = 0.9

# Score multiplier for a container, applied once if its text includes the title and again if it is marked up as content.
_PREFERENCE = 3


class PageTree:
    """The part of a site style tree that a page maps onto: ``_NODE_TYPE`` fields and statistics, parents first."""

    def __init__(self, nodes: list[dict]) -> None:
        self._nodes = nodes
        self._parents = [node["parent"] for node in nodes]
        self._roles = [Role(node["role"]) for node in nodes]
        self._upwards = range(len(nodes) - 1, -1, -1)

    def composite_importance(self) -> list[float]:
        """Compute each node's importance from 0 to 1, weighting its own text and its children by mean character count."""
        chars = [node["chars"] for node in self._nodes]
        weighted_chars, unlinked_chars = (
            [node["chars"] * node[name] for node in self._nodes]
            for name in ("content", "unlinked")
        )
        importance = [0.0] * len(chars)
        for index in self._upwards:
            node, parent = self._nodes[index], self._parents[index]
            if chars[index]:
                subtree_importance = weighted_chars[index] / chars[index]
                subtree_weight = _ATTENUATION ** (node["styles"] - 1)
                # High style diversity indicates content, except in link lists. Low diversity is not penalized.
                presentation = max(
                    subtree_importance,
                    node["presentation"] * unlinked_chars[index] / chars[index],
                )
                importance[index] = (
                    subtree_weight * subtree_importance
                    + (1 - subtree_weight) * presentation
                )
            if parent >= 0:
                chars[parent] += chars[index]
                unlinked_chars[parent] += unlinked_chars[index]
                weighted_chars[parent] += chars[index] * importance[index]
        return importance

    def standing(self) -> list[list[int]]:
        """Return each node's recurring boilerplate blocks, which are removed even if its other text is kept.

        Subheadings and table cells are exempt. So is mostly recurring text inside a declared article, which indicates
        near-duplicate pages.
        """
        in_article = self._below(self._having(Role.ARTICLE))
        return [
            (
                []
                if Role.DEPENDENT in role
                or is_in_article
                and node["standing_share"] > 1 / 2
                else node["standing"] or []
            )
            for node, role, is_in_article in zip(self._nodes, self._roles, in_article)
        ]

    def kept(self, threshold: float) -> list[bool]:
        """Return whether each node's own text is main content.

        The core is the container with the highest information score. The paths from the root to the core and its
        title are never pruned. Any other subtree is pruned if its importance is too low. Outside the article,
        importance is first scaled by the squared ratio of the subtree's information score to the core's. The core's
        own text is scored without its recurring blocks (see ``standing``).
        """
        importance, (core, own_scores, max_scores) = (
            self.composite_importance(),
            self._information(),
        )
        core_path = self._ancestry(core)
        articles = core_path & self._having(Role.ARTICLE)
        # Keep a declared article even if every page on the site is a near-duplicate of it.
        min_importance = threshold * (importance[core] if articles else 1)
        titles = sorted(
            title
            for title in self._having(Role.TITLE)
            if importance[title] >= min_importance
        )
        branch_points = self._forks(core_path)
        title = max(titles, key=branch_points.__getitem__, default=0)
        protected_nodes = core_path | self._ancestry(title)
        core_families = {self._nodes[index]["family"] for index in core_path}
        intro_nodes = (
            set(range(title, core)) - core_path if branch_points[title] else set()
        )
        in_title_scope = self._below({branch_points[title]})
        in_article = self._below({core} | articles)

        def compute_weight(score: float) -> float:
            return (
                min(score / max_scores[core], 1) ** 2
                if score and max_scores[core]
                else 1
            )

        reachable = []
        keep_mask = []
        recurring_blocks = self.standing()
        for index, (node, parent, role) in enumerate(
            zip(self._nodes, self._parents, self._roles)
        ):
            follows_parent = Role.DEPENDENT in role and in_article[parent]
            weight = 1
            if parent in protected_nodes and not (
                in_article[parent]
                or index in intro_nodes
                or node["family"] in core_families
            ):
                weight = compute_weight(
                    max_scores[index]
                    if in_title_scope[parent]
                    else max(max_scores[index], own_scores[index])
                )
            is_core_text = index == core or parent == core and Role.BOX not in role
            cutoff = (
                min_importance * (1 - node["standing_share"])
                if is_core_text and recurring_blocks[index]
                else min_importance
            )
            reachable.append(
                index in protected_nodes
                or reachable[parent]
                and (follows_parent or importance[index] * weight >= cutoff)
            )
            weight = (
                compute_weight(node["chars"] * node["content"])
                if index in protected_nodes and not in_title_scope[index]
                else 1
            )
            keep_mask.append(
                reachable[index]
                and (
                    follows_parent
                    or 0 < node["content"] * max(weight, in_article[index]) >= cutoff
                )
            )
        return keep_mask

    def _information(self) -> tuple[int, list[float], list[float]]:
        """Return the core's index, each node's own information score, and the highest container score in each subtree.

        The score is the importance-weighted character count per page. A container's score includes its text elements
        but not nested containers, so many short comments do not add up to a high score.
        """
        own_scores = [node["chars"] * node["content"] for node in self._nodes]
        title_scores = [
            score * (Role.TITLE in role) for score, role in zip(own_scores, self._roles)
        ]
        max_scores = [0.0] * len(own_scores)
        in_content = self._below(self._having(Role.CONTENT))
        for index in self._upwards:
            parent = self._parents[index]
            if Role.BOX in self._roles[index]:
                own_scores[index] *= _PREFERENCE ** (
                    (0 < title_scores[index] < own_scores[index]) + in_content[index]
                )
                max_scores[index] = max(max_scores[index], own_scores[index])
            else:
                own_scores[parent] += own_scores[index]
                title_scores[parent] += title_scores[index]
            if parent >= 0:
                max_scores[parent] = max(max_scores[parent], max_scores[index])
        in_titled_article = self._below(
            self._having(Role.ARTICLE) & self._ancestry(*self._having(Role.TITLE))
        )
        return (
            max(
                sorted(self._having(Role.BOX)),
                key=lambda index: (in_titled_article[index], own_scores[index]),
            ),
            own_scores,
            max_scores,
        )

    def _having(self, role: Role) -> set[int]:
        return {
            index for index, node_roles in enumerate(self._roles) if role in node_roles
        }

    def _ancestry(self, *indices: int) -> set[int]:
        ancestors = set()
        for index in indices:
            while index >= 0 and index not in ancestors:
                ancestors.add(index)
                index = self._parents[index]
        return ancestors

    def _forks(self, targets: set[int]) -> list[int]:
        """Return each node's nearest ancestor (including itself) in ``targets``, or -1 if there is none."""
        nearest_ancestors = []
        for index, parent in enumerate(self._parents):
            nearest_ancestors.append(
                index
                if index in targets
                else nearest_ancestors[parent] if parent >= 0 else -1
            )
        return nearest_ancestors

    def _below(self, roots: set[int]) -> list[bool]:
        return [ancestor >= 0 for ancestor in self._forks(roots)]
