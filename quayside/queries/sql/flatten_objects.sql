SELECT * EXCLUDE (author, assignee, milestone, reactions, app, labels, assignees),
       author.login AS author__login, author.id AS author__id, author.site_admin AS author__site_admin,
       assignee.login AS assignee__login, assignee.id AS assignee__id, assignee.site_admin AS assignee__site_admin,
       milestone.id AS milestone__id, milestone.title AS milestone__title, milestone.due_on AS milestone__due_on,
       milestone.creator.login AS milestone__creator__login, milestone.creator.id AS milestone__creator__id,
       milestone.creator.site_admin AS milestone__creator__site_admin,
       reactions.total_count AS reactions__total_count, reactions."+1" AS reactions__x1,
       reactions."-1" AS reactions___1,
       app.id AS performed_via_hosted_app__id, app.slug AS performed_via_hosted_app__slug,
       app.permissions.contents AS performed_via_hosted_app__permissions__contents,
       app.permissions.issues AS performed_via_hosted_app__permissions__issues,
       app.permissions.pull_requests_from_forks AS performed_via_hosted_app__permissions__pull_requests_from_forks,
       app.permissions.pull_requests_comment_only_reviews
           AS performed_via_hosted_app__permissions__pull_requests_comment_only_reviews
FROM (SELECT * RENAME (performed_via_hosted_app AS app) FROM issue_versions)
